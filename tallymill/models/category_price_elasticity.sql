-- The slope of log quantity on log price within products, per category, with its standard error.
WITH sold AS (
    SELECT productkey, unitprice::DECIMAL(30, 4) AS price, quantity FROM sales_csv
    WHERE productkey IS NOT NULL AND unitprice > 0 AND quantity > 0
),
prices AS (SELECT productkey, list(price ORDER BY price) AS sorted FROM sold GROUP BY ALL),
middles AS (
    SELECT productkey, sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1] AS twice_median
    FROM prices
),
categories AS (SELECT productkey, min(category) AS category FROM dim_product GROUP BY ALL),
centred AS (
    SELECT category, productkey, min(price) OVER product < max(price) OVER product AS varies,
           ln(price) - avg(ln(price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sold JOIN middles USING (productkey) LEFT JOIN categories USING (productkey)
    WHERE price * 2 <= twice_median * 3 AND price * 6 >= twice_median
    WINDOW product AS (PARTITION BY productkey)
),
fitted AS (
    SELECT *, if(bool_or(varies) OVER own, sum(x * y) OVER own / sum(x * x) OVER own, NULL) AS slope
    FROM centred WINDOW own AS (PARTITION BY category)
)
SELECT category, count(*) AS line_count, count(DISTINCT productkey) AS product_count,
       min(slope) AS elasticity,
       sqrt(sum((y - slope * x) ^ 2) / sum(x * x) / nullif(line_count - product_count - 1, 0))
           AS standard_error
FROM fitted GROUP BY category
