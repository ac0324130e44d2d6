WITH {{housing_numbers}},
judged AS (
    SELECT
        column_name,
        x,
        abs(x - avg(x) OVER own) > 2 * stddev_pop(x) OVER own AS by_z,
        quantile_cont(x, .25) OVER own AS q1,
        quantile_cont(x, .75) OVER own AS q3,
        x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS by_iqr
    FROM housing_numbers
    WINDOW own AS (PARTITION BY column_name)
)
SELECT
    column_name,
    count(x) AS n_values,
    count(*) FILTER (by_z AND by_iqr) AS n_both,
    count(*) FILTER (by_z AND NOT by_iqr) AS n_z_only,
    count(*) FILTER (NOT by_z AND by_iqr) AS n_iqr_only,
    count(*) FILTER (NOT by_z AND NOT by_iqr) AS n_neither
FROM judged
GROUP BY column_name
