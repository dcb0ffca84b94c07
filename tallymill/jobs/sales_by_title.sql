-- Employees, lines, sales and profit per job title, joined line by line.
SELECT title,
       count(DISTINCT employeekey) AS employees,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(round(sales - cost, 2))::DOUBLE AS total_profit
FROM sales_csv LEFT JOIN salesperson_csv USING (employeekey)
GROUP BY title
