-- Per order month, the share of its lines that were loaded within 1, 7, 30 and 90 days.
WITH waits AS (
    SELECT orderdate, loaded_at::DATE - orderdate AS waited
    FROM fact_sales WHERE orderdate > DATE '1970-01-01' AND orderdate < DATE '2099-12-31'
)
SELECT date_trunc('month', orderdate)::DATE AS month_start, count(*) AS line_count,
       count(*) FILTER (waited <= 1) / count(*) AS share_within_1d,
       count(*) FILTER (waited <= 7) / count(*) AS share_within_7d,
       count(*) FILTER (waited <= 30) / count(*) AS share_within_30d,
       count(*) FILTER (waited <= 90) / count(*) AS share_within_90d,
       max(waited)::INTEGER AS longest_lag_days
FROM waits
GROUP BY ALL
