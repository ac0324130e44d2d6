WITH {{records}},
shifted AS (
    SELECT row_no, COLUMNS(* EXCLUDE (row_no)) - min(COLUMNS(* EXCLUDE (row_no))) OVER ()
    FROM records
)
SELECT
    row_no,
    COLUMNS(* EXCLUDE (row_no)) / coalesce(nullif(max(COLUMNS(* EXCLUDE (row_no))) OVER (), 0), 1)
FROM shifted
