-- The repeated dimension keys, with the lines and sales that each adds.
WITH uses(dimension, fact_key, sales) AS (
    SELECT 'dim_product', productkey, sales FROM fact_sales
    UNION ALL SELECT 'dim_region', salesterritorykey, sales FROM fact_sales
    UNION ALL SELECT 'dim_reseller', resellerkey, sales FROM fact_sales
    UNION ALL SELECT 'dim_salesperson', employeekey, sales FROM fact_sales
),
entries(dimension, dimension_key, key_offset, content) AS (
    SELECT 'dim_product', productkey, 0, [product, category] FROM dim_product
    UNION ALL SELECT 'dim_region', salesterritorykey, 1, [region, country] FROM dim_region
    UNION ALL SELECT 'dim_reseller', resellerkey, 0, [reseller] FROM dim_reseller
    UNION ALL SELECT 'dim_salesperson', employeekey, 0, [salesperson] FROM dim_salesperson
),
repeated AS (
    SELECT dimension, dimension_key, dimension_key::HUGEINT + key_offset AS fact_key,
           count(*) AS row_count, count(DISTINCT content) AS distinct_rows
    FROM entries WHERE dimension_key IS NOT NULL
    GROUP BY ALL HAVING row_count > 1
)
SELECT dimension, dimension_key, row_count, distinct_rows,
       count(uses.fact_key) AS fact_lines,
       count(uses.fact_key) * (row_count - 1) AS extra_lines,
       (coalesce(sum(sales), 0) * (row_count - 1))::DOUBLE AS extra_sales
FROM repeated LEFT JOIN uses USING (dimension, fact_key)
GROUP BY 1, 2, 3, 4
