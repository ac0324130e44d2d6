SELECT
    row_no,
    row_number() OVER (ORDER BY row_no) - 1 AS row_pos,
    (ntile(5) OVER (ORDER BY row_no) - 1)::INT AS fold
FROM study_records
