WITH {{csv_lines}},
named AS (SELECT DISTINCT dataset, unnest(names) AS column_name FROM headers)
SELECT
    dataset,
    column_name,
    CASE
        WHEN bool_and(is_integer) THEN 'bigint'
        WHEN NOT bool_and(is_number) THEN 'string'
        ELSE 'double'
    END AS data_type,
    count(value_text) AS n_values,
    (SELECT count(*) FROM accepted_lines a WHERE a.dataset = named.dataset) - n_values AS n_missing
FROM named LEFT JOIN csv_values USING (dataset, column_name)
GROUP BY dataset, column_name
