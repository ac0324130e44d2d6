WITH cells AS (
    FROM exam_results UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (study_hours, attendance, assignment_score, exam_score)
    )
),
boxes AS (
    SELECT
        column_name,
        count(x) AS n_values,
        quantile_cont(x::DOUBLE, .25) AS q1,
        median(x::DOUBLE) AS median_value,
        quantile_cont(x::DOUBLE, .75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    GROUP BY column_name
)
SELECT
    boxes.*,
    min(least(x, q1)) FILTER (x >= lower_fence) AS lower_whisker,
    max(greatest(x, q3)) FILTER (x <= upper_fence) AS upper_whisker,
    count(*) FILTER (x < lower_fence) AS n_below,
    count(*) FILTER (x > upper_fence) AS n_above
FROM boxes JOIN cells USING (column_name)
GROUP BY ALL
