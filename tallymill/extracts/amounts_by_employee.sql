-- Exact sales and cost per employee key.
SELECT employeekey, sum(sales)::DOUBLE AS actual_sales, sum(cost)::DOUBLE AS actual_cost
FROM sales_csv
GROUP BY ALL
