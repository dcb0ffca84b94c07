-- The reseller dimension after the newer export was merged into it.
WITH stored AS (
    SELECT resellerkey, min(reseller) AS old_name FROM dim_reseller
    WHERE resellerkey IS NOT NULL GROUP BY resellerkey
),
incoming AS (
    SELECT resellerkey, min(reseller) AS new_name FROM reseller_csv
    WHERE resellerkey IS NOT NULL GROUP BY resellerkey
)
SELECT resellerkey, coalesce(new_name, old_name) AS reseller, old_name AS previous_reseller,
       CASE WHEN stored.resellerkey IS NULL THEN 'inserted'
            WHEN incoming.resellerkey IS NULL THEN 'retained'
            WHEN coalesce(new_name, old_name) IS DISTINCT FROM old_name THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN incoming USING (resellerkey)
