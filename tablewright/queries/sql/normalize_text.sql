SELECT
    passenger_id,
    lower(regexp_replace(
        COLUMNS(['full_name', 'sex', 'ticket', 'cabin', 'embarked']),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ))
FROM passenger_list
