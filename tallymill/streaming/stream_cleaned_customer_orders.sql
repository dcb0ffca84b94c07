-- The silver table once all web order rows have been streamed into it.
SELECT order_id, customer_id, coalesce(category, 'Unknown') AS category, order_amount, status,
       CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada' WHEN 'DE' THEN 'Germany'
            ELSE country END AS country,
       order_date,
       CASE WHEN order_amount >= 300 THEN 'High Value'
            WHEN order_amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
FROM customer_orders
