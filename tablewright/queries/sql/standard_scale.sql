SELECT
    row_no,
    (COLUMNS(* EXCLUDE (row_no)) - avg(COLUMNS(* EXCLUDE (row_no))) OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (row_no))) OVER (), 0), 1)
FROM (SELECT row_no, price, area, bedrooms, bathrooms, stories, parking FROM housing)
