numbered_lines AS (
    SELECT file_id, dataset, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') parts
        FROM csv_files
    )
),
parsed_lines AS (
    SELECT
        file_id, dataset, line_no,
        CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM numbered_lines
    WHERE line <> ''
),
headers AS (
    SELECT f.file_id, f.dataset, f.file_name, coalesce(p.fields, []) AS names
    FROM csv_files f LEFT JOIN parsed_lines p ON p.file_id = f.file_id AND p.line_no = 1
),
data_lines AS (
    SELECT p.*, h.names FROM parsed_lines p JOIN headers h USING (file_id) WHERE line_no > 1
),
accepted_lines AS (SELECT * FROM data_lines WHERE len(fields) <= len(names)),
csv_values AS (
    SELECT
        file_id, dataset, line_no, column_name,
        fields[list_position(names, column_name)] AS value_text,
        regexp_full_match(value_text, ' *[+-]?\d+ *')
            AND try_cast(value_text AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM accepted_lines)
    WHERE value_text NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    )
),
csv_records AS (
    SELECT
        file_id, dataset, line_no,
        map_from_entries(list((column_name, value_text)) FILTER (value_text IS NOT NULL)) AS field,
        coalesce(list(column_name) FILTER (NOT is_integer), []) AS non_integers,
        coalesce(list(column_name) FILTER (NOT is_number), []) AS non_numbers
    FROM accepted_lines LEFT JOIN csv_values USING (file_id, dataset, line_no)
    GROUP BY file_id, dataset, line_no
)
