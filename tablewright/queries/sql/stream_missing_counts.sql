WITH {{passengers}},
gaps AS (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM passengers)
SELECT column_name, n_rows, n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing)
