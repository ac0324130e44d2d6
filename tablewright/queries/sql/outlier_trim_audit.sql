WITH RECURSIVE {{passengers}},
turns (step_no, numbers, x, q1, q3) AS (
    SELECT 0, [survived, pclass, age, sibsp, parch, fare], 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM distinct_passengers
    UNION ALL
    SELECT
        step_no + 1,
        numbers,
        numbers[step_no + 1],
        quantile_cont(numbers[step_no + 1], .25) OVER (),
        quantile_cont(numbers[step_no + 1], .75) OVER ()
    FROM turns
    WHERE step_no < 6 AND x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
steps AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS step_no,
        unnest(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare']) AS column_name
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM steps LEFT JOIN turns USING (step_no)
)
SELECT
    step_no,
    column_name,
    count(numbers) AS n_before,
    q1,
    q3,
    lower_fence,
    upper_fence,
    count(numbers) - count(x) AS n_missing,
    count(*) FILTER (x < lower_fence) AS n_below,
    count(*) FILTER (x > upper_fence) AS n_above,
    count(*) FILTER (x BETWEEN lower_fence AND upper_fence) AS n_after
FROM fenced
GROUP BY ALL
