-- All sets of two or more products in at least twenty orders, grown one product at a time.
WITH RECURSIVE bought AS (
    SELECT DISTINCT salesordernumber, productkey FROM fact_sales
    WHERE quantity > 0 AND salesordernumber IS NOT NULL AND productkey IS NOT NULL
),
held(salesordernumber, items) AS (
    SELECT salesordernumber, [productkey] FROM bought
    UNION ALL (
        SELECT salesordernumber, list_append(items, productkey)
        FROM held JOIN bought USING (salesordernumber)
        WHERE productkey > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, productkey) >= 20
    )
)
SELECT array_to_string(items, ',') AS product_set, len(items)::INTEGER AS set_size,
       count(*) AS order_count
FROM held WHERE len(items) > 1
GROUP BY items
