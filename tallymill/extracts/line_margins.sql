-- Each line's profit and margin. The percentage is rounded in whole numbers, since DuckDB divides
-- decimals as doubles.
SELECT * REPLACE (
           unitprice::DOUBLE AS unitprice, sales::DOUBLE AS sales, cost::DOUBLE AS cost,
           profit::DOUBLE AS profit
       ),
       sign(profit) * sign(sales) * (
           (abs(profit) * 200000000 + abs(sales) * 10000)::HUGEINT
           // nullif(abs(sales) * 20000, 0)::HUGEINT
       ) / 100 AS margin_pct
FROM (
    SELECT * REPLACE (sales::DECIMAL(38, 4) AS sales),
           round(sales - cost, 2)::DECIMAL(38, 4) AS profit
    FROM sales_csv
)
