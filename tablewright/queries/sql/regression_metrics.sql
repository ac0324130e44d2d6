WITH errors AS (
    SELECT 'exam_results' AS dataset, exam_score::DOUBLE AS y, y - assignment_score AS e
    FROM exam_results
    UNION ALL
    SELECT 'study_records', exam_score, exam_score - assignment_score FROM study_records
)
SELECT
    dataset,
    count(e) AS n_rows,
    avg(abs(e)) AS mae,
    avg(e * e) AS mse,
    sqrt(mse) AS rmse,
    CASE
        WHEN n_rows < 2 THEN NULL
        WHEN var_pop(y) = 0 THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(y)
    END AS r2,
    CASE WHEN n_rows > 2 THEN 1 - (1 - r2) * (n_rows - 1) / (n_rows - 2) END AS adjusted_r2,
    avg(abs(e) / greatest(abs(y), 2 ** -52)) AS mape
FROM (VALUES ('exam_results'), ('study_records')) AS tables (dataset)
LEFT JOIN (FROM errors WHERE e IS NOT NULL) USING (dataset)
GROUP BY dataset
