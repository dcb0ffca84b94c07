-- One value tier per customer, from the mean amount of their current orders.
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
SELECT customer_id, count(*) AS order_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(cents) / 100 + sum(amount - cents / 100) AS total_amount,
       total_amount / count(amount) AS mean_amount,
       CASE WHEN round(mean_amount, 6) >= 300 THEN 'High Value'
            WHEN round(mean_amount, 6) >= 100 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM (
    SELECT *, if(isfinite(order_amount), order_amount, NULL) AS amount,
           if(abs(amount) < 1e13, round(amount * 100), 0) AS cents
    FROM current_orders
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
