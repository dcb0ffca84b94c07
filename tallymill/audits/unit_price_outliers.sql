-- The lines priced over three times above or below their product's exact median.
WITH prices AS (
    SELECT productkey, list(unitprice ORDER BY unitprice) AS sorted, count(*) AS n
    FROM sales_csv WHERE unitprice IS NOT NULL GROUP BY productkey
),
middles AS (
    SELECT productkey, n, sorted[(n + 1) // 2]::DECIMAL(30, 4) + sorted[n // 2 + 1] AS twice_median
    FROM prices
)
SELECT salesordernumber, productkey, orderdate, unitprice::DOUBLE AS unitprice,
       twice_median::DOUBLE / 2 AS median_price, n AS priced_lines,
       CASE WHEN unitprice::DECIMAL(30, 4) * 2 > twice_median * 3 THEN 'high'
            WHEN unitprice::DECIMAL(30, 4) * 6 < twice_median THEN 'low' END AS direction
FROM sales_csv JOIN middles USING (productkey)
WHERE twice_median > 0 AND direction IS NOT NULL
