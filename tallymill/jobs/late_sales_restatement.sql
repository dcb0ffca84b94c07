-- The months and territories that late lines changed, before and after.
WITH dated AS (
    SELECT date_trunc('month', orderdate)::DATE AS month_start, salesterritorykey, sales,
           loaded_at >= month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY AS late
    FROM fact_sales WHERE orderdate IS NOT NULL
)
SELECT month_start, salesterritorykey,
       count(*) FILTER (NOT late) AS closed_lines,
       coalesce(sum(sales) FILTER (NOT late), 0)::DOUBLE AS closed_sales,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0)::DOUBLE AS late_sales,
       coalesce(sum(sales), 0)::DOUBLE AS restated_sales
FROM dated
GROUP BY month_start, salesterritorykey
HAVING late_lines > 0
