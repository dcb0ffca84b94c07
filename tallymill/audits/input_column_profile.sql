-- Rows, nulls, blanks, different values and the top value's rows, for every input column. Adding
-- zero turns a negative zero into a plain one before values are compared as text.
WITH orders AS (SELECT * REPLACE (order_amount + 0.0 AS order_amount) FROM customer_orders),
cells(table_name, column_name, text) AS (
    SELECT 'fact_sales', * FROM (SELECT COLUMNS(*)::TEXT FROM fact_sales)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_product)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_region', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_region)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_reseller', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_reseller)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_salesperson', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_salesperson)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_orders', * FROM (SELECT COLUMNS(*)::TEXT FROM orders)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_csv', * FROM (SELECT COLUMNS(*)::TEXT FROM sales_csv)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'salesperson_csv', * FROM (SELECT COLUMNS(*)::TEXT FROM salesperson_csv)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'targets_csv', * FROM (SELECT COLUMNS(*)::TEXT FROM targets_csv)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'reseller_csv', * FROM (SELECT COLUMNS(*)::TEXT FROM reseller_csv)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'region_csv', * FROM (SELECT COLUMNS(*)::TEXT FROM region_csv)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(*) AS held FROM cells GROUP BY ALL),
listed AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN (
        'fact_sales', 'dim_product', 'dim_region', 'dim_reseller', 'dim_salesperson',
        'customer_orders', 'sales_csv', 'salesperson_csv', 'targets_csv', 'reseller_csv',
        'region_csv'
    )
)
SELECT table_name, column_name,
       coalesce(sum(held), 0)::BIGINT AS row_count,
       coalesce(sum(held) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(held) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_count,
       count(text) AS distinct_count,
       coalesce(max(held) FILTER (text IS NOT NULL), 0) AS top_value_count
FROM listed LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
