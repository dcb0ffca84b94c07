-- The narrowest type that fits all values of each column of each comma-separated file.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE feed != 'salesperson'
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_name, len(string_split(header, ',')) AS width,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND line != ''
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM records WHERE len(fields) = width
),
readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?[0-9]+')
                THEN try_cast(text AS INTEGER) END AS as_int,
           CASE WHEN regexp_full_match(text, '-?[0-9]+')
                THEN try_cast(text AS BIGINT) END AS as_bigint,
           if(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'), text, NULL) AS as_double,
           CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                THEN try_cast(text AS DATE) END AS as_date
    FROM cells
),
named AS (
    SELECT file_name, generate_subscripts(string_split(header, ','), 1) AS column_no,
           unnest(string_split(header, ',')) AS column_name
    FROM headers
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE count(nullif(text, ''))
            WHEN 0 THEN 'string' WHEN count(as_int) THEN 'int' WHEN count(as_bigint) THEN 'bigint'
            WHEN count(as_double) THEN 'double' WHEN count(as_date) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (text != '') AS value_count,
       count(*) FILTER (text = '') AS null_count
FROM named LEFT JOIN readings USING (file_name, column_no)
GROUP BY 1, 2, 3
