-- Each reseller row with a trimmed address, a standard country and its number of territories.
WITH spellings AS (
    SELECT country_region AS spelling FROM reseller_csv UNION SELECT country FROM region_csv
),
folded AS (
    SELECT spelling, nullif(trim(spelling, ' '), '') AS bare,
           translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
    FROM spellings
),
standard AS (
    SELECT spelling,
           CASE WHEN low IN ('us', 'usa', 'united states') THEN 'United States'
                WHEN low IN ('uk', 'united kingdom') THEN 'United Kingdom'
                WHEN low IN ('fr', 'france') THEN 'France'
                WHEN low IN ('ca', 'canada') THEN 'Canada'
                WHEN low IN ('de', 'germany') THEN 'Germany' ELSE bare END AS name
    FROM folded
),
territories AS (
    SELECT name, count(*) AS n FROM region_csv JOIN standard ON country = spelling GROUP BY name
)
SELECT resellerkey, reseller, nullif(trim(city, ' '), '') AS city,
       nullif(trim(state_province, ' '), '') AS state_province, name AS country,
       CASE WHEN name IN ('United States', 'Canada') THEN 'North America'
            WHEN name IN ('United Kingdom', 'Germany', 'France') THEN 'Europe'
            ELSE 'Other' END AS region_group,
       coalesce(n, 0) AS territory_count
FROM reseller_csv
LEFT JOIN standard ON country_region = spelling
LEFT JOIN territories USING (name)
