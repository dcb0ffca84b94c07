-- Each year's change in sales, split into won, growing, shrinking and lost resellers.
WITH lines AS (
    SELECT resellerkey, year(orderdate)::INTEGER AS y, sales, quantity FROM fact_sales
    WHERE resellerkey IS NOT NULL
      AND orderdate > DATE '1970-01-01' AND orderdate < DATE '2099-12-31'
),
compared(order_year) AS (SELECT y FROM lines INTERSECT SELECT y + 1 FROM lines),
paired AS (
    SELECT order_year,
           coalesce(sum(sales) FILTER (y < order_year), 0) AS earlier,
           coalesce(sum(sales) FILTER (y = order_year), 0) AS later
    FROM compared JOIN lines ON y IN (order_year - 1, order_year)
    GROUP BY order_year, resellerkey
)
SELECT order_year, sum(earlier)::DOUBLE AS previous_sales,
       sum(if(earlier <= 0, later - earlier, 0))::DOUBLE AS won_sales,
       sum(if(0 < earlier AND earlier < later, later - earlier, 0))::DOUBLE AS grown_sales,
       sum(if(0 < later AND later < earlier, later - earlier, 0))::DOUBLE AS shrunk_sales,
       sum(if(later <= 0 AND 0 < earlier, later - earlier, 0))::DOUBLE AS lost_sales,
       sum(later)::DOUBLE AS current_sales
FROM paired
GROUP BY order_year
