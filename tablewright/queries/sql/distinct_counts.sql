WITH {{passengers}},
counts AS (SELECT count(DISTINCT COLUMNS(*)) FROM passengers)
SELECT
    column_name,
    n_distinct,
    CASE
        WHEN column_name NOT IN ('full_name', 'sex', 'ticket', 'cabin', 'embarked') THEN 'unchanged'
        WHEN n_distinct > 2 THEN 'dummies'
        WHEN n_distinct = 2 THEN 'binary'
        ELSE 'unchanged'
    END AS encoding_rule,
    if(encoding_rule = 'dummies', n_distinct - 1, 1) AS n_encoded_columns
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
