SELECT
    column_a,
    'exam_score' AS column_b,
    count(x + exam_score) AS n_pairs,
    nullif(corr(x, exam_score), 'NaN') AS r
FROM exam_results UNPIVOT INCLUDE NULLS (
    x FOR column_a IN (study_hours, attendance, assignment_score)
)
GROUP BY column_a
