SELECT DISTINCT
    passenger_id,
    dense_rank() OVER (ORDER BY sex NULLS LAST) - 1 AS sex_code,
    dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1 AS ticket_code,
    dense_rank() OVER (ORDER BY cabin NULLS LAST) - 1 AS cabin_code,
    dense_rank() OVER (ORDER BY embarked NULLS LAST) - 1 AS embarked_code
FROM passenger_list
