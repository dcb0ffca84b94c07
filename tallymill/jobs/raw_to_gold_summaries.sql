-- The three gold summaries, one below the other. In CSV files empty text becomes null.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
),
labelled AS (
    SELECT 'sales_by_region' AS summary, region AS name, country, sales, profit FROM enriched
    UNION ALL SELECT 'sales_by_rep', salesperson, NULL, sales, profit FROM enriched
    UNION ALL SELECT 'sales_by_category', category, NULL, sales, profit FROM enriched
)
SELECT summary, nullif(name, '') AS group_name, nullif(country, '') AS country,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit
FROM labelled
GROUP BY 1, 2, 3
