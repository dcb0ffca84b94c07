-- The businesses behind the reseller keys, from a comparison of all names within each city.
-- DuckDB's levenshtein counts bytes, so it only preselects and the test is made on characters.
WITH RECURSIVE named AS (
    SELECT DISTINCT resellerkey,
           regexp_replace(lower(city), '[^\p{L}\p{Nd}]', '', 'g') AS town,
           regexp_replace(lower(reseller), '[^\p{L}\p{Nd}]', '', 'g') AS name
    FROM reseller_csv WHERE resellerkey IS NOT NULL
),
close AS MATERIALIZED (
    SELECT a.resellerkey AS a_key, b.resellerkey AS b_key, a.name AS longer, b.name AS shorter
    FROM named AS a JOIN named AS b USING (town)
    WHERE town != '' AND b.name != ''
      AND CASE WHEN len(a.name) - len(b.name) IN (0, 1) THEN levenshtein(a.name, b.name) <= 4 END
),
one_edit AS (
    SELECT a_key, b_key FROM close
    WHERE list_bool_or([
        starts_with(shorter, left(longer, place - 1)) AND ends_with(shorter, longer[place + 1:])
        FOR place IN generate_series(1, len(longer))
    ])
),
links AS (FROM one_edit UNION SELECT b_key, a_key FROM one_edit),
reached(resellerkey, other) AS (
    SELECT resellerkey, resellerkey FROM named
    UNION
    SELECT resellerkey, b_key FROM reached JOIN links ON other = a_key
),
members AS (SELECT resellerkey, min(other) AS master_key FROM reached GROUP BY resellerkey),
sold AS (SELECT resellerkey, sum(sales) AS sales FROM fact_sales GROUP BY resellerkey)
SELECT resellerkey, master_key, count(*) OVER business AS cluster_size,
       coalesce(sum(sales) OVER business, 0)::DOUBLE AS cluster_sales
FROM members LEFT JOIN sold USING (resellerkey)
WINDOW business AS (PARTITION BY master_key)
