-- Each sales line's cost, rounded to cents.
SELECT salesordernumber, productkey, cost::DOUBLE AS cost, round(cost, 2)::DOUBLE AS rounded_cost
FROM fact_sales
