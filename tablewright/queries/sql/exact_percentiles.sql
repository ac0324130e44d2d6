WITH {{housing_numbers}}
SELECT
    column_name,
    unnest([0, 25, 50, 75, 100]) AS pct,
    count(x) AS n_values,
    unnest(quantile_cont(x, [0, .25, .5, .75, 1])) AS pct_value
FROM housing_numbers
GROUP BY column_name
