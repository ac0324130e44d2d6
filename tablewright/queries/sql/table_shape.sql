SELECT 'passenger_list' AS dataset, count(*) AS n_rows, 12 AS n_columns FROM passenger_list
UNION ALL SELECT 'late_passengers', count(*), 12 FROM late_passengers
UNION ALL SELECT 'housing', count(*), 13 FROM housing
UNION ALL SELECT 'exam_results', count(*), 5 FROM exam_results
UNION ALL SELECT 'study_records', count(*), 4 FROM study_records
