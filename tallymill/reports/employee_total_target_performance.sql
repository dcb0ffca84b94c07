-- Each employee's total sales against the sum of their targets. The percentage is rounded in whole
-- numbers, since DuckDB divides decimals as doubles.
WITH sold AS (
    SELECT employeekey, sum(sales) AS sales, sum(cost) AS cost FROM sales_csv
    WHERE employeekey IS NOT NULL GROUP BY employeekey
),
planned AS (
    SELECT employeekey, sum(target) AS target FROM targets_csv
    WHERE employeekey IS NOT NULL GROUP BY employeekey
),
totals AS (
    SELECT employeekey, coalesce(sales, 0) AS actual, coalesce(cost, 0) AS spent, target
    FROM sold FULL JOIN planned USING (employeekey)
),
names AS (SELECT employeekey, min(salesperson) AS salesperson FROM salesperson_csv GROUP BY ALL)
SELECT employeekey, salesperson, actual::DOUBLE AS actual_sales, spent::DOUBLE AS actual_cost,
       target::DOUBLE AS total_target,
       sign(actual) * sign(target) * (
           (abs(actual) * 200000000 + abs(target) * 10000)::HUGEINT
           // nullif(abs(target) * 20000, 0)::HUGEINT
       ) / 100 AS target_achievement_pct,
       (actual - target)::DOUBLE AS variance
FROM totals LEFT JOIN names USING (employeekey)
