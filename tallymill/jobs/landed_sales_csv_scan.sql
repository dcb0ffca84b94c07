-- The lines of landed sales files, bound by header name and flagged where damaged.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE feed = 'fact_sales'
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_name, line_no, string_split(header, ',') AS names,
           ['SalesOrderNumber', 'OrderDate', 'ProductKey', 'ResellerKey', 'EmployeeKey',
            'SalesTerritoryKey', 'Quantity', 'Sales', 'Cost'] AS wanted,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND line != ''
),
bound AS (
    SELECT file_name, line_no,
           CASE WHEN len(fields) = len(names)
                THEN [fields[list_position(names, name)] FOR name IN wanted] END AS f
    FROM records
    WHERE list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)
),
typed AS (
    SELECT *,
           nullif(f[1], '') AS SalesOrderNumber,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001'
                THEN try_cast(f[2] AS DATE) END AS OrderDate,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+')
                THEN try_cast(f[3] AS BIGINT) END AS ProductKey,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+')
                THEN try_cast(f[4] AS BIGINT) END AS ResellerKey,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+')
                THEN try_cast(f[5] AS BIGINT) END AS EmployeeKey,
           CASE WHEN regexp_full_match(f[6], '-?[0-9]+')
                THEN try_cast(f[6] AS BIGINT) END AS SalesTerritoryKey,
           CASE WHEN regexp_full_match(f[7], '-?[0-9]+')
                THEN try_cast(f[7] AS INTEGER) END AS Quantity,
           CASE WHEN regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(f[8] AS DOUBLE) END AS Sales,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(f[9] AS DOUBLE) END AS Cost
    FROM bound
)
SELECT * EXCLUDE (f), f IS NULL OR NOT (
           (f[2] = '' OR OrderDate IS NOT NULL)
           AND (f[3] = '' OR ProductKey IS NOT NULL)
           AND (f[4] = '' OR ResellerKey IS NOT NULL)
           AND (f[5] = '' OR EmployeeKey IS NOT NULL)
           AND (f[6] = '' OR SalesTerritoryKey IS NOT NULL)
           AND (f[7] = '' OR Quantity IS NOT NULL)
           AND (f[8] = '' OR Sales IS NOT NULL)
           AND (f[9] = '' OR Cost IS NOT NULL)
       ) AS malformed
FROM typed
