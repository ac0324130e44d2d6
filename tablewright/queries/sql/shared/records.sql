records AS (
    SELECT * REPLACE (if(isnan(study_hours), NULL, study_hours) AS study_hours) FROM study_records
),
distinct_records AS (SELECT DISTINCT * EXCLUDE (row_no) FROM records)
