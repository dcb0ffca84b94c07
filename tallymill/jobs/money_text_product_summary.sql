-- The product summary of the valid lines of landed files that write money as text.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE feed = 'sales_csv'
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS f
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1
      AND header = 'salesordernumber,productkey,employeekey,quantity,unitprice,sales,cost'
),
typed AS (
    SELECT *,
           nullif(f[1], '') AS salesordernumber,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+')
                THEN try_cast(f[2] AS BIGINT) END AS productkey,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+')
                THEN try_cast(f[3] AS BIGINT) END AS employeekey,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+')
                THEN try_cast(f[4] AS INTEGER) END AS quantity,
           [
               CASE WHEN regexp_full_match(amount, '-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,4})?')
                     AND NOT regexp_matches(replace(amount, ',', ''), '\d{15}')
                    THEN try_cast(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 4)) END
               FOR amount IN [regexp_replace(text, '^\((.*)\)$', '-\1') FOR text IN f]
           ] AS money
    FROM records WHERE len(f) = 7
),
valid AS (
    SELECT *, money[5] AS unitprice, money[6] AS sales, money[7] AS cost
    FROM typed
    WHERE (f[2] = '' OR productkey IS NOT NULL)
      AND (f[3] = '' OR employeekey IS NOT NULL)
      AND (f[4] = '' OR quantity IS NOT NULL)
      AND (f[5] = '' OR unitprice IS NOT NULL)
      AND (f[6] = '' OR sales IS NOT NULL)
      AND (f[7] = '' OR cost IS NOT NULL)
)
SELECT productkey,
       sum(sales)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(salesordernumber) AS order_count,
       sum(unitprice)::DOUBLE / count(unitprice) AS avg_unit_price
FROM valid
GROUP BY productkey
