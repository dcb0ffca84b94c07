-- The plain mean unit price per product key.
SELECT productkey, sum(unitprice)::DOUBLE / count(unitprice) AS avg_unit_price
FROM sales_csv
GROUP BY ALL
