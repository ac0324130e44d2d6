WITH {{records}},
penalty AS (SELECT 0 AS alpha),
{{score_fit}}
SELECT
    student_id,
    exam_score,
    w0 + w1 * study_hours + w2 * attendance + w3 * assignment_score AS prediction
FROM exam_results, fit
