-- Per reseller and trading day, the trailing 90 days' sales and the gap since the last order.
WITH daily AS (
    SELECT resellerkey, orderdate, coalesce(sum(sales), 0) AS sales, count(*) AS n
    FROM fact_sales WHERE resellerkey IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL
)
SELECT resellerkey, orderdate, sales::DOUBLE AS day_sales,
       (sum(sales) OVER recent)::DOUBLE AS trailing_sales,
       (sum(n) OVER recent)::BIGINT AS trailing_lines,
       (orderdate - lag(orderdate) OVER history)::INTEGER AS days_since_previous
FROM daily
WINDOW history AS (PARTITION BY resellerkey ORDER BY orderdate),
       recent AS (history RANGE INTERVAL 89 DAYS PRECEDING)
