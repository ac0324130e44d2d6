WITH {{csv_lines}}
SELECT
    h.file_id,
    h.dataset,
    h.file_name,
    len(h.names)::INT AS n_columns,
    count(line_no) AS n_lines,
    count(*) FILTER (len(fields) = len(h.names)) AS n_complete,
    count(*) FILTER (len(fields) < len(h.names)) AS n_short,
    count(*) FILTER (len(fields) > len(h.names)) AS n_too_long,
    count(line_no) - count(fields) AS n_broken
FROM headers h LEFT JOIN data_lines USING (file_id)
GROUP BY ALL
