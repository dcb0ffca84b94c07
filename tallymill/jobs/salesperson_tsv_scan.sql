-- The valid lines of landed, tab-separated salesperson files.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines WHERE feed = 'salesperson'
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1
      AND header = concat_ws(chr(9), 'EmployeeKey', 'EmployeeID', 'Salesperson', 'Title', 'UPN')
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+')
                THEN try_cast(f[1] AS BIGINT) END AS EmployeeKey,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+')
                THEN try_cast(f[2] AS BIGINT) END AS EmployeeID,
           nullif(f[3], '') AS Salesperson,
           nullif(f[4], '') AS Title,
           nullif(f[5], '') AS UPN
    FROM records WHERE len(f) = 5
)
SELECT * EXCLUDE (f) FROM typed
WHERE (f[1] = '' OR EmployeeKey IS NOT NULL)
  AND (f[2] = '' OR EmployeeID IS NOT NULL)
