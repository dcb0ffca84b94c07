-- Size, depth, sales and target of each employee's whole team, by a breadth-first search down the
-- reporting lines. The percentage is rounded in whole numbers, since DuckDB divides decimals as
-- doubles.
WITH RECURSIVE sold AS (
    SELECT employeekey, sum(sales) AS sales, sum(cost) AS cost FROM sales_csv
    WHERE employeekey IS NOT NULL GROUP BY employeekey
),
planned AS (
    SELECT employeekey, sum(target) AS target FROM targets_csv
    WHERE employeekey IS NOT NULL GROUP BY employeekey
),
members(head, employeekey, depth) USING KEY (head, employeekey) AS (
    SELECT DISTINCT employeekey, employeekey, 0 FROM salesperson_csv WHERE employeekey IS NOT NULL
    UNION ALL
    SELECT DISTINCT members.head, report.employeekey, members.depth + 1
    FROM members JOIN salesperson_csv AS report ON report.managerkey = members.employeekey
    WHERE report.employeekey IS NOT NULL AND NOT EXISTS (
        FROM recurring.members AS seen
        WHERE seen.head = members.head AND seen.employeekey = report.employeekey
    )
),
teams AS (
    SELECT head, count(*) AS team_size, max(depth) AS team_depth,
           coalesce(sum(sales), 0) AS actual, coalesce(sum(target), 0) AS goal
    FROM members LEFT JOIN sold USING (employeekey) LEFT JOIN planned USING (employeekey)
    GROUP BY head
)
SELECT head AS employeekey, team_size, team_depth,
       actual::DOUBLE AS team_sales, goal::DOUBLE AS team_target,
       sign(actual) * sign(goal) * (
           (abs(actual) * 200000000 + abs(goal) * 10000)::HUGEINT
           // nullif(abs(goal) * 20000, 0)::HUGEINT
       ) / 100 AS target_achievement_pct
FROM teams
