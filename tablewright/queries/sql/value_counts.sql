WITH texts AS (
    SELECT
        survived::VARCHAR AS survived,
        nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS title,
        ticket
    FROM passenger_list
)
SELECT
    column_name,
    value_text,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank
FROM texts UNPIVOT (value_text FOR column_name IN (survived, title, ticket))
GROUP BY column_name, value_text
