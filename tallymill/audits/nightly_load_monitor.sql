-- Each date's load beside the median of the same weekday in the eight weeks before.
WITH lines AS (
    SELECT loaded_at::DATE AS load_date,
           min(loaded_at::DATE) OVER (
               PARTITION BY salesordernumber, orderdate, productkey, resellerkey, employeekey,
                            salesterritorykey, quantity, sales, cost
           ) AS first_date
    FROM fact_sales
),
calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM lines
),
loads AS (
    SELECT load_date, count(first_date) AS line_count,
           count(*) FILTER (first_date < load_date) AS resent_lines
    FROM calendar LEFT JOIN lines USING (load_date) GROUP BY ALL
),
compared AS (
    SELECT loads.*, median(earlier.line_count)::DOUBLE AS usual_lines
    FROM loads
    CROSS JOIN generate_series(1, 8) AS back (weeks)
    LEFT JOIN loads AS earlier ON earlier.load_date = loads.load_date - 7 * weeks::INTEGER
    GROUP BY ALL
)
SELECT *,
       CASE WHEN line_count = 0 THEN 'missing'
            WHEN coalesce(usual_lines, 0) = 0 THEN 'no_baseline'
            WHEN line_count < usual_lines / 2 THEN 'low'
            WHEN line_count > usual_lines * 2 THEN 'high' ELSE 'ok' END AS load_status
FROM compared
