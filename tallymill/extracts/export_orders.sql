-- The exported files hold the web order states unchanged.
SELECT * FROM customer_orders
