-- Reseller lines and standing web orders per month, country and category.
WITH categories AS (SELECT productkey, min(category) AS category FROM dim_product GROUP BY ALL),
countries AS (
    SELECT salesterritorykey::HUGEINT + 1 AS salesterritorykey, min(country) AS country
    FROM dim_region GROUP BY ALL
),
current_orders AS (
    SELECT * FROM customer_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, status, order_amount, customer_id, category, country,
                 order_date
    ) = 1
),
trade AS (
    SELECT false AS is_web, orderdate, country, category, sales, NULL::DOUBLE AS amount
    FROM fact_sales
    LEFT JOIN categories USING (productkey)
    LEFT JOIN countries USING (salesterritorykey)
    UNION ALL
    SELECT true, order_date, country, category, NULL, if(isfinite(order_amount), order_amount, NULL)
    FROM current_orders WHERE coalesce(status, '') NOT IN ('Cancelled', 'Returned')
)
SELECT date_trunc('month', orderdate)::DATE AS month_start,
       CASE country WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
            WHEN 'UK' THEN 'United Kingdom' WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada'
            WHEN 'DE' THEN 'Germany' ELSE country END AS country,
       coalesce(category, 'Unknown') AS category,
       count(*) FILTER (NOT is_web) AS reseller_lines,
       count(*) FILTER (is_web) AS web_orders,
       coalesce(sum(sales), 0)::DOUBLE AS reseller_sales,
       coalesce(fsum(amount), 0) AS web_sales,
       reseller_sales + web_sales AS total_sales
FROM trade GROUP BY 1, 2, 3
