-- Each sales line's profit.
SELECT salesordernumber, productkey, sales::DOUBLE AS sales, cost::DOUBLE AS cost,
       round(sales - cost, 2)::DOUBLE AS profit
FROM fact_sales
