-- The sales keys that find no dimension row, with their lines and sales.
WITH uses(dimension, fact_key, sales) AS (
    SELECT 'dim_product', productkey, sales FROM fact_sales
    UNION ALL SELECT 'dim_region', salesterritorykey, sales FROM fact_sales
    UNION ALL SELECT 'dim_reseller', resellerkey, sales FROM fact_sales
    UNION ALL SELECT 'dim_salesperson', employeekey, sales FROM fact_sales
),
known(dimension, fact_key) AS (
    SELECT 'dim_product', productkey FROM dim_product
    UNION ALL SELECT 'dim_region', salesterritorykey::HUGEINT + 1 FROM dim_region
    UNION ALL SELECT 'dim_reseller', resellerkey FROM dim_reseller
    UNION ALL SELECT 'dim_salesperson', employeekey FROM dim_salesperson
)
SELECT dimension, fact_key, count(*) AS line_count, sum(sales)::DOUBLE AS total_sales
FROM uses ANTI JOIN known USING (dimension, fact_key)
GROUP BY ALL
