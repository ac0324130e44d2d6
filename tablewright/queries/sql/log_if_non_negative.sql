WITH {{housing_numbers}},
allowed AS (
    SELECT column_name FROM housing_numbers GROUP BY column_name
    HAVING count(x) = count(*) AND min(x) >= 0
),
logged AS (
    SELECT row_no, column_name, if(column_name IN (FROM allowed), ln(1 + x), x) AS x
    FROM housing_numbers
),
listing AS (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY list_position(
        ['price', 'area', 'bedrooms', 'bathrooms', 'stories', 'parking'], column_name
    )), '') AS logged_columns
    FROM allowed
)
SELECT *
FROM logged PIVOT (
    any_value(x) FOR column_name IN ('price', 'area', 'bedrooms', 'bathrooms', 'stories', 'parking')
), listing
