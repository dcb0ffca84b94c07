-- Whether each order reaches, or sits exactly on, each tier's floor.
SELECT order_id, order_amount >= 300 AS from_300, order_amount = 300 AS at_300,
       order_amount >= 100 AS from_100, order_amount = 100 AS at_100
FROM customer_orders
