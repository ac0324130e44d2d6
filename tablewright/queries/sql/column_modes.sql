WITH texts AS (SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM housing),
winners AS (
    SELECT column_name, value_text, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value_text)
    GROUP BY column_name, value_text
    QUALIFY n = max(n) OVER (PARTITION BY column_name)
)
SELECT
    column_name,
    if(column_type = 'BIGINT', min(try_cast(value_text AS BIGINT))::VARCHAR, min(value_text))
        AS mode_text,
    coalesce(max(n), 0) AS n_rows,
    count(n) AS n_tied
FROM (DESCRIBE housing) LEFT JOIN winners USING (column_name)
WHERE column_name <> 'row_no'
GROUP BY column_name, column_type
