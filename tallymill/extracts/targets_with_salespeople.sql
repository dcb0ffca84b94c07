-- Each sales target with its employee.
SELECT employeekey, target::DOUBLE AS target, targetmonth, employeeid, salesperson, title
FROM targets_csv LEFT JOIN salesperson_csv USING (employeekey)
