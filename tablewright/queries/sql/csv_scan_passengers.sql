WITH {{csv_lines}}
SELECT
    file_id,
    line_no,
    field['passenger_id']::BIGINT AS passenger_id,
    field['survived']::BIGINT AS survived,
    field['pclass']::BIGINT AS pclass,
    field['full_name'] AS full_name,
    field['sex'] AS sex,
    field['age']::DOUBLE AS age,
    field['sibsp']::BIGINT AS sibsp,
    field['parch']::BIGINT AS parch,
    field['ticket'] AS ticket,
    field['fare']::DOUBLE AS fare,
    field['cabin'] AS cabin,
    field['embarked'] AS embarked
FROM csv_records
WHERE dataset = 'passengers'
    AND NOT list_has_any(non_integers, ['passenger_id', 'survived', 'pclass', 'sibsp', 'parch'])
    AND NOT list_has_any(non_numbers, ['age', 'fare'])
