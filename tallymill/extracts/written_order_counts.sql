-- Both copies of the cleaned orders get every order row.
SELECT unnest(['silver/cleaned_customer_orders', 'silver/cleaned_customer_orders_csv']) AS folder,
       (SELECT count(*) FROM customer_orders) AS row_count
