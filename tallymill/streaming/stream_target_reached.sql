-- Each positive monthly target with its sales and the first day on which they covered it.
WITH planned AS (
    SELECT employeekey, date_trunc('month', targetmonth)::DATE AS month_start, sum(target) AS goal
    FROM targets_csv WHERE employeekey IS NOT NULL AND targetmonth IS NOT NULL
    GROUP BY ALL HAVING goal > 0
),
running AS (
    SELECT employeekey, date_trunc('month', orderdate)::DATE AS month_start, orderdate, sales,
           sum(sales) OVER (PARTITION BY employeekey, month_start ORDER BY orderdate) AS so_far
    FROM sales_csv WHERE sales IS NOT NULL
)
SELECT employeekey, month_start, goal::DOUBLE AS target,
       coalesce(sum(sales), 0)::DOUBLE AS actual_sales,
       min(orderdate) FILTER (so_far >= goal) AS reached_on
FROM planned LEFT JOIN running USING (employeekey, month_start)
GROUP BY employeekey, month_start, goal
