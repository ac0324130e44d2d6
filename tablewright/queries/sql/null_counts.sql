WITH {{passengers}},
{{late}},
gaps AS (
    SELECT 'passenger_list' AS dataset, count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM passengers
    UNION ALL
    SELECT 'late_passengers', count(*), count(*) - count(COLUMNS(*)) FROM late
)
SELECT dataset, column_name, n_rows, n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_missing)
