-- Monthly sales in percent of the month's target. The percentage is rounded in whole numbers,
-- since DuckDB divides decimals as doubles.
WITH sold AS (
    SELECT employeekey, date_trunc('month', orderdate)::DATE AS month_start, sum(sales) AS sales
    FROM sales_csv WHERE employeekey IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT employeekey, date_trunc('month', targetmonth)::DATE AS month_start, sum(target) AS goal
    FROM targets_csv WHERE employeekey IS NOT NULL AND targetmonth IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT employeekey, month_start, coalesce(sales, 0) AS actual, goal
    FROM sold FULL JOIN planned USING (employeekey, month_start)
)
SELECT employeekey, month_start, actual::DOUBLE AS actual_sales, goal::DOUBLE AS target,
       sign(actual) * sign(goal) * (
           (abs(actual) * 200000000 + abs(goal) * 10000)::HUGEINT
           // nullif(abs(goal) * 20000, 0)::HUGEINT
       ) / 100 AS target_achievement_pct
FROM months
