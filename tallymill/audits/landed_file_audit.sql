-- Separator, header state and odd lines of each landed file.
WITH lines AS (
    SELECT feed, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM landed_lines
),
headers AS (
    SELECT feed, file_name, regexp_replace(line, '^\x{FEFF}', '') AS header
    FROM lines WHERE line_no = 1
),
headed AS (
    SELECT lines.*, coalesce(header, '') AS head,
           if(len(string_split(head, chr(9))) > len(string_split(head, ',')), 'tab', 'comma')
               AS separator
    FROM lines LEFT JOIN headers USING (feed, file_name)
),
split AS (
    SELECT *,
           if(separator = 'tab', string_split(head, chr(9)),
              regexp_extract_all(',' || head, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)) AS names,
           if(separator = 'tab', string_split(line, chr(9)),
              regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)) AS fields,
           CASE feed
               WHEN 'fact_sales' THEN ['SalesOrderNumber', 'OrderDate', 'ProductKey', 'ResellerKey',
                   'EmployeeKey', 'SalesTerritoryKey', 'Quantity', 'Sales', 'Cost']
               WHEN 'customer_orders' THEN ['order_id', 'customer_id', 'category', 'order_amount',
                   'status', 'country', 'order_date']
               WHEN 'sales_csv' THEN ['salesordernumber', 'productkey', 'employeekey', 'quantity',
                   'unitprice', 'sales', 'cost']
               WHEN 'salesperson' THEN ['EmployeeKey', 'EmployeeID', 'Salesperson', 'Title', 'UPN']
           END AS expected
    FROM headed
)
SELECT feed, file_name, separator, len(names)::INTEGER AS header_fields,
       CASE WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            WHEN list_has_all(names, expected) THEN 'extra'
            ELSE 'missing' END AS header_status,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND line = '') AS empty_lines,
       count(*) FILTER (line_no > 1 AND line != '' AND line = head) AS repeated_headers,
       count(*) FILTER (line_no > 1 AND line != '' AND len(fields) != len(names)) AS ragged_lines
FROM split
GROUP BY 1, 2, 3, 4, 5
