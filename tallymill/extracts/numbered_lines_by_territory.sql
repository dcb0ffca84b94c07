-- Sales lines with an order number, per territory key.
SELECT salesterritorykey, count(salesordernumber) AS order_count FROM fact_sales GROUP BY ALL
