-- Rounded sales per order date.
SELECT orderdate, round(sum(sales), 2)::DOUBLE AS total_sales FROM fact_sales GROUP BY ALL
