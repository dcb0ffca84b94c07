-- The order and product pairs on which the two sales exports disagree.
WITH fact AS (
    SELECT salesordernumber, productkey, count(*) AS n, sum(sales) AS amount, sum(quantity) AS units
    FROM fact_sales GROUP BY ALL
),
other AS (
    SELECT salesordernumber, productkey, count(*) AS n, sum(sales) AS amount, sum(quantity) AS units
    FROM sales_csv GROUP BY ALL
)
SELECT coalesce(fact.salesordernumber, other.salesordernumber) AS salesordernumber,
       coalesce(fact.productkey, other.productkey) AS productkey,
       CASE WHEN other.n IS NULL THEN 'only_fact' WHEN fact.n IS NULL THEN 'only_export'
            ELSE 'different' END AS finding,
       coalesce(fact.n, 0) AS fact_lines, coalesce(other.n, 0) AS export_lines,
       fact.amount::DOUBLE AS fact_amount, other.amount::DOUBLE AS export_amount,
       fact.units::BIGINT AS fact_quantity, other.units::BIGINT AS export_quantity
FROM fact FULL JOIN other
  ON fact.salesordernumber IS NOT DISTINCT FROM other.salesordernumber
 AND fact.productkey IS NOT DISTINCT FROM other.productkey
WHERE fact.n IS DISTINCT FROM other.n
   OR fact.amount IS DISTINCT FROM other.amount
   OR fact.units IS DISTINCT FROM other.units
