-- Orders, employees and prices per product key.
SELECT productkey, count(*) AS line_count,
       count(DISTINCT salesordernumber) AS distinct_orders,
       count(DISTINCT employeekey) AS distinct_employees,
       min(unitprice)::DOUBLE AS min_unit_price, max(unitprice)::DOUBLE AS max_unit_price,
       sum(unitprice)::DOUBLE / count(unitprice) AS avg_unit_price,
       (sum(unitprice::DECIMAL(28, 4) * quantity) FILTER (quantity > 0))::DOUBLE
           / sum(quantity) FILTER (quantity > 0 AND unitprice IS NOT NULL) AS weighted_unit_price
FROM sales_csv
GROUP BY productkey
