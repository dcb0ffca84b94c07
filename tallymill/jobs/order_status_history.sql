-- One validity interval for each status that an order passed through.
WITH moments AS (
    SELECT order_id, updated_at, min(
        translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS status
    FROM customer_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL
    GROUP BY order_id, updated_at
),
changes AS (
    SELECT * FROM moments
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT order_id, (row_number() OVER history)::INTEGER AS version_no, status,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
       lead(updated_at) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
