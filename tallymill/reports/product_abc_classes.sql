-- Products ranked by sales and classed by cumulative revenue.
WITH totals AS (
    SELECT productkey, sum(sales) AS sold FROM sales_csv
    WHERE productkey IS NOT NULL GROUP BY productkey HAVING sold > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sold) OVER best_first AS so_far,
           sum(sold) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY sold DESC, productkey)
)
SELECT productkey, sold::DOUBLE AS total_sales, sales_rank,
       so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - sold) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - sold) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
