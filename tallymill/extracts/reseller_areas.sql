-- Each reseller's state and country under their hyphenated names.
SELECT resellerkey, state_province AS "state-province", country_region AS "country-region"
FROM reseller_csv
