-- The valid lines of landed order files, cleaned.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE feed = 'customer_orders'
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS f
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1
      AND header = 'order_id,customer_id,category,order_amount,status,country,order_date'
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+')
                THEN try_cast(f[1] AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+')
                THEN try_cast(f[2] AS BIGINT) END AS customer_id,
           nullif(f[3], '') AS category,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(f[4] AS DOUBLE) END AS order_amount,
           nullif(f[5], '') AS status,
           nullif(f[6], '') AS country,
           CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[7] >= '0001'
                THEN try_cast(f[7] AS DATE) END AS order_date
    FROM records WHERE len(f) = 7
)
SELECT file_name, line_no,
       order_id, customer_id, coalesce(category, 'Unknown') AS category, order_amount, status,
       CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada' WHEN 'DE' THEN 'Germany'
            ELSE country END AS country,
       order_date,
       CASE WHEN order_amount >= 300 THEN 'High Value'
            WHEN order_amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment
FROM typed
WHERE (f[1] = '' OR order_id IS NOT NULL)
  AND (f[2] = '' OR customer_id IS NOT NULL)
  AND (f[4] = '' OR order_amount IS NOT NULL)
  AND (f[7] = '' OR order_date IS NOT NULL)
