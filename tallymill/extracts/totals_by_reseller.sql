-- Lines, sales and profit per reseller key.
SELECT resellerkey,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(round(sales - cost, 2))::DOUBLE AS total_profit
FROM fact_sales
GROUP BY ALL
