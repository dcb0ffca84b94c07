-- Salespeople ranked by each year's sales, with their rank of the year before.
WITH yearly AS (
    SELECT year(orderdate)::INTEGER AS order_year, employeekey,
           count(DISTINCT salesordernumber) AS distinct_orders, coalesce(sum(sales), 0) AS sales
    FROM fact_sales WHERE employeekey IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY order_year ORDER BY sales DESC) AS sales_rank FROM yearly
),
earlier AS (
    SELECT order_year + 1 AS order_year, employeekey, sales_rank AS previous_rank FROM ranked
),
names AS (SELECT employeekey, min(salesperson) AS salesperson FROM dim_salesperson GROUP BY ALL)
SELECT order_year, employeekey, salesperson, distinct_orders, sales::DOUBLE AS total_sales,
       sales_rank, previous_rank
FROM ranked
LEFT JOIN earlier USING (order_year, employeekey)
LEFT JOIN names USING (employeekey)
