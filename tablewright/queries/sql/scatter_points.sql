WITH {{records}},
points AS (
    SELECT 'assignment' AS plot, assignment_score::DOUBLE AS x, exam_score::DOUBLE AS y
    FROM exam_results
    UNION ALL
    SELECT 'hours', study_hours, exam_score FROM distinct_records
)
SELECT plot, x, y, count(*) AS n_rows FROM points WHERE x + y IS NOT NULL GROUP BY ALL
