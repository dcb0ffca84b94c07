-- Per territory and key offset, the lines that find a region and those whose countries agree.
WITH tried AS (SELECT *, unnest([0, 1]) AS key_offset FROM fact_sales),
compared AS (
    SELECT salesterritorykey, key_offset,
           EXISTS (
               FROM dim_region
               WHERE dim_region.salesterritorykey::HUGEINT + key_offset = tried.salesterritorykey
           ) AS is_matched,
           EXISTS (
               FROM dim_region JOIN reseller_csv ON country = country_region
               WHERE dim_region.salesterritorykey::HUGEINT + key_offset = tried.salesterritorykey
                 AND reseller_csv.resellerkey = tried.resellerkey
           ) AS agrees
    FROM tried
)
SELECT salesterritorykey, key_offset, count(*) AS line_count,
       count(*) FILTER (is_matched) AS matched_lines, count(*) FILTER (agrees) AS agreeing_lines
FROM compared
GROUP BY ALL
