-- The sales targets as stored.
SELECT * REPLACE (target::DOUBLE AS target) FROM targets_csv
