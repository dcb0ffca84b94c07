-- How often orders move from one status to another, and after how many hours on average.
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
),
moves AS (
    SELECT status AS from_status, lead(status) OVER history AS to_status,
           date_sub('second', updated_at, lead(updated_at) OVER history) AS waited
    FROM changes
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS interval_count,
       sum(waited)::DOUBLE / count(waited) / 3600 AS mean_hours
FROM moves
GROUP BY ALL
