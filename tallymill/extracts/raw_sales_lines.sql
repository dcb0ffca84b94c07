-- The sales fact as stored.
SELECT * REPLACE (sales::DOUBLE AS sales, cost::DOUBLE AS cost) FROM fact_sales
