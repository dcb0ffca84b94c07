-- Each year's change in sales, split into volume, price and product range.
WITH lines AS (
    SELECT productkey, year(orderdate)::INTEGER AS y, sales, quantity FROM fact_sales
    WHERE productkey IS NOT NULL
      AND orderdate > DATE '1970-01-01' AND orderdate < DATE '2099-12-31'
),
compared(order_year) AS (SELECT y FROM lines INTERSECT SELECT y + 1 FROM lines),
paired AS (
    SELECT order_year,
           coalesce(sum(sales) FILTER (y < order_year), 0) AS earlier,
           coalesce(sum(sales) FILTER (y = order_year), 0) AS later,
           sum(quantity) FILTER (y < order_year) AS earlier_units,
           sum(quantity) FILTER (y = order_year) AS later_units,
           CASE WHEN earlier_units > 0 AND later_units > 0
                THEN earlier::DOUBLE * (later_units / earlier_units - 1) END AS valued,
           round_even(valued * 100, 0)::DECIMAL(30, 0) * 0.01 AS volume
    FROM compared JOIN lines ON y IN (order_year - 1, order_year)
    GROUP BY order_year, productkey
)
SELECT order_year, sum(earlier)::DOUBLE AS previous_sales,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
       coalesce(sum(later - earlier - volume), 0)::DOUBLE AS price_effect,
       sum(if(volume IS NULL, later - earlier, 0))::DOUBLE AS range_effect,
       sum(later)::DOUBLE AS current_sales
FROM paired
GROUP BY order_year
