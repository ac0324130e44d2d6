WITH {{passengers}},
{{late}},
{{records}},
counts (dataset, n_rows, n_distinct) AS (
    SELECT 'passenger_list', count(*), count(DISTINCT t) FROM passengers t
    UNION ALL SELECT 'late_passengers', count(*), count(DISTINCT t) FROM late t
    UNION ALL SELECT 'exam_results', count(*), count(DISTINCT t) FROM exam_results t
    UNION ALL SELECT 'housing', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_no) FROM housing) t
    UNION ALL SELECT 'study_records', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_no) FROM records) t
)
SELECT dataset, n_rows, n_rows - n_distinct AS n_duplicates FROM counts
