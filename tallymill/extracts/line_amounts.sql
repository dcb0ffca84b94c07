-- Each sales line's amounts.
SELECT salesordernumber, productkey, orderdate, quantity,
       sales::DOUBLE AS sales, cost::DOUBLE AS cost
FROM fact_sales
