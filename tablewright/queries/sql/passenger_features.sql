SELECT
    passenger_id,
    nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS title,
    length(full_name)::INT AS name_length,
    sibsp + parch + 1 AS family_size,
    if(family_size = 1, 1, 0)::BIGINT AS is_alone
FROM passenger_list
