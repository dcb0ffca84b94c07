-- Each order's country before and after codes are spelled out.
SELECT order_id, country,
       CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada' WHEN 'DE' THEN 'Germany'
            ELSE country END AS country_name
FROM customer_orders
