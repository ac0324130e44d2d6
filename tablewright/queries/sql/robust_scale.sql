WITH {{housing_numbers}},
scaled AS (
    SELECT
        row_no,
        column_name,
        (x - median(x) OVER own) / coalesce(
            nullif(quantile_cont(x, .75) OVER own - quantile_cont(x, .25) OVER own, 0), 1
        ) AS x
    FROM housing_numbers
    WINDOW own AS (PARTITION BY column_name)
)
SELECT *
FROM scaled PIVOT (
    any_value(x) FOR column_name IN ('price', 'area', 'bedrooms', 'bathrooms', 'stories', 'parking')
)
