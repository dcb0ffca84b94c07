-- Each selling employee's details and all-time sales and cost.
SELECT employeekey, employeeid, salesperson, title, actual_sales, actual_cost
FROM (
    SELECT employeekey, sum(sales)::DOUBLE AS actual_sales, sum(cost)::DOUBLE AS actual_cost
    FROM sales_csv GROUP BY employeekey
)
LEFT JOIN salesperson_csv USING (employeekey)
