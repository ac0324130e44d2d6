WITH {{csv_lines}}
SELECT file_id, line_no, column_name, dataset, value_text AS bad_text
FROM csv_values
WHERE NOT is_number AND column_name NOT IN (
    'full_name', 'sex', 'ticket', 'cabin', 'embarked', 'mainroad', 'guestroom', 'basement',
    'hotwaterheating', 'airconditioning', 'prefarea', 'furnishingstatus'
)
