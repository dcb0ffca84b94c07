-- The runs of three or more consecutive months in which an employee missed the target.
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
),
missed AS (
    SELECT *, lag(month_start) OVER (PARTITION BY employeekey ORDER BY month_start)
              IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS opens
    FROM months WHERE goal > 0 AND actual < goal
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY employeekey ORDER BY month_start) AS streak
    FROM missed
)
SELECT employeekey, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS streak_months, sum(goal - actual)::DOUBLE AS shortfall
FROM numbered
GROUP BY employeekey, streak
HAVING count(*) >= 3
