WITH numbers AS (
    SELECT price, area, bedrooms, bathrooms, stories, parking
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM housing)
),
homes AS (
    SELECT * FROM (SELECT coalesce(COLUMNS(*), median(COLUMNS(*)::DOUBLE) OVER ()) FROM numbers)
    WHERE COLUMNS(*) >= 0
),
{{trimmed_homes}}
SELECT
    column_name,
    count(x) AS n_values,
    avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value,
    min(x) AS min_value,
    quantile_cont(x, .25) AS q1,
    median(x) AS median_value,
    quantile_cont(x, .75) AS q3,
    max(x) AS max_value
FROM (FROM trimmed_homes UNION ALL BY NAME SELECT NULL AS price) UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (price, area, bedrooms, bathrooms, stories, parking)
)
GROUP BY column_name
