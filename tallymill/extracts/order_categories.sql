-- Each order's category before and after filling.
SELECT order_id, category, coalesce(category, 'Unknown') AS filled_category FROM customer_orders
