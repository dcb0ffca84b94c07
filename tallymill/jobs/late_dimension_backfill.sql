-- The sales lines to which the newer reseller list gives another name than the older one.
WITH older AS (SELECT resellerkey, min(reseller) AS name FROM dim_reseller GROUP BY ALL),
newer AS (SELECT resellerkey, min(reseller) AS name FROM reseller_csv GROUP BY ALL)
SELECT salesordernumber, orderdate, productkey, resellerkey, sales::DOUBLE AS sales,
       older.name AS previous_reseller, newer.name AS reseller,
       if(older.name IS NULL, 'filled', 'renamed') AS change_kind
FROM fact_sales
LEFT JOIN older USING (resellerkey)
JOIN newer USING (resellerkey)
WHERE newer.name IS NOT NULL AND newer.name IS DISTINCT FROM older.name
