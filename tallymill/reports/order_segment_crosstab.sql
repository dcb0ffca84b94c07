-- Per cleaned country and category: order rows in each value tier, customers and revenue.
-- Whole cents are summed apart from the rest, so that the order of adding does not matter.
SELECT CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada' WHEN 'DE' THEN 'Germany'
            ELSE country END AS country,
       coalesce(category, 'Unknown') AS category,
       count(*) FILTER (order_amount >= 300) AS high_value_orders,
       count(*) FILTER (order_amount >= 100 AND order_amount < 300) AS medium_value_orders,
       count(*) FILTER (order_amount < 100 OR order_amount IS NULL) AS low_value_orders,
       count(DISTINCT customer_id) AS customers,
       sum(cents) / 100 + sum(amount - cents / 100) AS total_amount
FROM (
    SELECT *, if(isfinite(order_amount), order_amount, NULL) AS amount,
           if(abs(amount) < 1e13, round(amount * 100), 0) AS cents
    FROM customer_orders
)
GROUP BY 1, 2
