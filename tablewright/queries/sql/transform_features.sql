WITH {{passengers}},
{{passenger_medians}},
scaled AS (
    SELECT
        passenger_id,
        column_name,
        (x - median(x) OVER own) / coalesce(
            nullif(quantile_cont(x, .75) OVER own - quantile_cont(x, .25) OVER own, 0),
            nullif(max(x) OVER own - min(x) OVER own, 0),
            1
        ) AS x
    FROM filled_numbers UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (survived, pclass, age, sibsp, parch, fare)
    )
    WINDOW own AS (PARTITION BY column_name)
),
logged AS (
    SELECT * REPLACE (if(min(x) OVER (PARTITION BY column_name) >= 0, ln(1 + x), x) AS x)
    FROM scaled
),
wide AS (
    PIVOT logged ON column_name IN ('survived', 'pclass', 'age', 'sibsp', 'parch', 'fare')
    USING any_value(x)
)
SELECT
    w.*,
    w.sibsp + w.parch + 1 AS family_size,
    length(p.full_name)::INT AS name_length,
    CASE
        WHEN low = high THEN 'Medium'
        WHEN 3 * (w.survived - low) <= high - low THEN 'Low'
        WHEN 3 * (w.survived - low) <= 2 * (high - low) THEN 'Medium'
        ELSE 'High'
    END AS category
FROM wide w JOIN distinct_passengers p USING (passenger_id),
    (SELECT min(survived) AS low, max(survived) AS high FROM wide)
