-- The number of records in each of the thirteen output folders.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
),
datasets(layer, dataset, row_count) AS (
    SELECT 'silver', 'enriched_sales', count(*) FROM enriched
    UNION ALL SELECT 'silver', 'cleaned_customer_orders', count(*) FROM customer_orders
    UNION ALL SELECT 'gold', 'sales_by_region', count(DISTINCT [region, country]) FROM enriched
    UNION ALL SELECT 'gold', 'sales_by_rep', count(DISTINCT [salesperson]) FROM enriched
    UNION ALL SELECT 'gold', 'sales_by_category', count(DISTINCT [category]) FROM enriched
    UNION ALL SELECT 'transformed', 'sales_summary_by_product', count(DISTINCT [productkey])
              FROM sales_csv
    UNION ALL SELECT 'transformed', 'reseller_geographic', count(*)
              FROM reseller_csv LEFT JOIN region_csv ON city = country
    UNION ALL SELECT 'transformed', 'employee_performance', count(*)
              FROM (SELECT DISTINCT employeekey FROM sales_csv)
              LEFT JOIN salesperson_csv USING (employeekey)
              LEFT JOIN targets_csv USING (employeekey)
)
SELECT layer || '/' || dataset AS folder, dataset,
       if(layer = 'transformed', 'csv', 'parquet') AS format, row_count
FROM datasets
UNION ALL
SELECT layer || '/' || dataset || '_csv', dataset, 'csv', row_count
FROM datasets WHERE layer != 'transformed'
