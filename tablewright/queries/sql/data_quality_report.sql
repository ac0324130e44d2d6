WITH {{passengers}},
{{records}},
homes AS (SELECT * EXCLUDE (row_no) FROM housing),
studies AS (SELECT * EXCLUDE (row_no) FROM records),
tables (dataset, n_rows, n_distinct, n_values, names, types) AS (
    SELECT
        'passenger_list', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))],
        (SELECT list(column_name) FROM (DESCRIBE passenger_list)),
        [UNPACK(typeof(min(COLUMNS(*))))]
    FROM passengers t
    UNION ALL
    SELECT
        'housing', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))],
        (SELECT list(column_name)[2:] FROM (DESCRIBE housing)),
        [UNPACK(typeof(min(COLUMNS(*))))]
    FROM homes t
    UNION ALL
    SELECT
        'exam_results', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))],
        (SELECT list(column_name) FROM (DESCRIBE exam_results)),
        [UNPACK(typeof(min(COLUMNS(*))))]
    FROM exam_results t
    UNION ALL
    SELECT
        'study_records', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))],
        (SELECT list(column_name)[2:] FROM (DESCRIBE study_records)),
        [UNPACK(typeof(min(COLUMNS(*))))]
    FROM studies t
)
SELECT
    dataset,
    unnest(names) AS column_name,
    generate_subscripts(names, 1)::INT AS column_pos,
    replace(lower(unnest(types)), 'varchar', 'string') AS data_type,
    n_rows - unnest(n_values) AS n_missing,
    n_rows,
    len(names)::INT AS n_columns,
    n_rows - n_distinct AS n_duplicates
FROM tables
