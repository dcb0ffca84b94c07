-- All-time actuals against each single target. The percentage is rounded in whole numbers, since
-- DuckDB divides decimals as doubles.
WITH actuals AS (
    SELECT employeekey, sum(sales) AS sold, sum(cost) AS spent FROM sales_csv GROUP BY employeekey
),
goals AS (SELECT employeekey, target::DECIMAL(38, 4) AS goal FROM targets_csv)
SELECT employeekey, employeeid, salesperson, title,
       sold::DOUBLE AS actual_sales, spent::DOUBLE AS actual_cost, goal::DOUBLE AS target,
       sign(sold) * sign(goal) * (
           (abs(sold) * 200000000 + abs(goal) * 10000)::HUGEINT
           // nullif(abs(goal) * 20000, 0)::HUGEINT
       ) / 100 AS target_achievement_pct,
       (sold - goal)::DOUBLE AS variance
FROM actuals
LEFT JOIN salesperson_csv USING (employeekey)
LEFT JOIN goals USING (employeekey)
