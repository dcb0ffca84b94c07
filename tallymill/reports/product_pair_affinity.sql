-- The pairs of products in at least three orders, with confidence and lift.
WITH bought AS (
    SELECT DISTINCT salesordernumber, productkey FROM fact_sales
    WHERE quantity > 0 AND salesordernumber IS NOT NULL AND productkey IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY productkey) AS n FROM bought),
pairs AS (
    SELECT a.productkey AS product_a, b.productkey AS product_b, count(*) AS pair_orders,
           a.n AS orders_a, b.n AS orders_b
    FROM counted AS a JOIN counted AS b USING (salesordernumber)
    WHERE a.productkey < b.productkey
    GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT salesordernumber) FROM bought) / (orders_a * orders_b)
           AS lift
FROM pairs
