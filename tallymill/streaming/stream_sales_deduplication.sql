-- Each sales line once, whenever it was delivered.
SELECT * REPLACE (sales::DOUBLE AS sales, cost::DOUBLE AS cost)
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM fact_sales)
