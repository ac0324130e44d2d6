WITH {{passengers}}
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
FROM passengers UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (survived, pclass, age, sibsp, parch, fare)
)
GROUP BY column_name
