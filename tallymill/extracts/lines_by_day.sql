-- Sales lines per order date.
SELECT orderdate, count(*) AS line_count FROM fact_sales GROUP BY ALL
