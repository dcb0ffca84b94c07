-- Each order's value tier.
SELECT order_id, order_amount,
       CASE WHEN order_amount >= 300 THEN 'High Value'
            WHEN order_amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
FROM customer_orders
