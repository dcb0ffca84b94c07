-- Lines and sales at each stage, and what each has more than the raw fact.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
),
pieces(stage, line_count, sales) AS (
    SELECT 'raw', count(*), sum(sales) FROM fact_sales
    UNION ALL SELECT 'silver', count(*), sum(sales) FROM enriched
    UNION ALL SELECT 'sales_by_region', count(*), round(sum(sales), 2)::DECIMAL(38, 4)
              FROM enriched GROUP BY region, country
    UNION ALL SELECT 'sales_by_rep', count(*), round(sum(sales), 2)::DECIMAL(38, 4)
              FROM enriched GROUP BY salesperson
    UNION ALL SELECT 'sales_by_category', count(*), round(sum(sales), 2)::DECIMAL(38, 4)
              FROM enriched GROUP BY category
    UNION ALL SELECT unnest(['sales_by_region', 'sales_by_rep', 'sales_by_category']), 0, 0
),
stages AS (
    SELECT stage, sum(line_count)::BIGINT AS line_count, coalesce(sum(sales), 0) AS sales
    FROM pieces GROUP BY stage
)
SELECT stage, line_count, sales::DOUBLE AS total_sales,
       line_count - (SELECT line_count FROM stages WHERE stage = 'raw') AS extra_lines,
       (sales - (SELECT sales FROM stages WHERE stage = 'raw'))::DOUBLE AS extra_sales
FROM stages
