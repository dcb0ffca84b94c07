-- Monthly sales per country and category, with growth on the month and on the year before.
-- Percentages are rounded in whole numbers, since DuckDB divides decimals as doubles.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
),
monthly AS (
    SELECT [country, category] AS series, date_trunc('month', orderdate)::DATE AS month_start,
           coalesce(sum(sales), 0) AS sales
    FROM enriched WHERE orderdate IS NOT NULL GROUP BY ALL
),
month_ago(series, month_start, last_month) AS (
    SELECT series, (month_start + INTERVAL 1 MONTH)::DATE, sales FROM monthly
),
year_ago(series, month_start, last_year) AS (
    SELECT series, (month_start + INTERVAL 12 MONTH)::DATE, sales FROM monthly
)
SELECT series[1] AS Country, series[2] AS ProductCategory, month_start,
       sales::DOUBLE AS total_sales,
       sign(sales - last_month) * (
           (abs(sales - last_month) * 200000000 + abs(last_month) * 10000)::HUGEINT
           // nullif(abs(last_month) * 20000, 0)::HUGEINT
       ) / 100 AS month_growth_pct,
       sign(sales - last_year) * (
           (abs(sales - last_year) * 200000000 + abs(last_year) * 10000)::HUGEINT
           // nullif(abs(last_year) * 20000, 0)::HUGEINT
       ) / 100 AS year_growth_pct
FROM monthly
LEFT JOIN month_ago USING (series, month_start)
LEFT JOIN year_ago USING (series, month_start)
