-- Current orders per status and value tier once all states have arrived.
-- Whole cents are summed apart from the rest, so that the order of adding does not matter.
WITH current_orders AS (
    SELECT * FROM customer_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, status, order_amount, customer_id, category, country,
                 order_date
    ) = 1
)
SELECT status,
       CASE WHEN order_amount >= 300 THEN 'High Value'
            WHEN order_amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
       count(*) AS order_count,
       coalesce(sum(cents) / 100 + sum(amount - cents / 100), 0) AS total_amount
FROM (
    SELECT *, if(isfinite(order_amount), order_amount, NULL) AS amount,
           if(abs(amount) < 1e13, round(amount * 100), 0) AS cents
    FROM current_orders
)
GROUP BY ALL
