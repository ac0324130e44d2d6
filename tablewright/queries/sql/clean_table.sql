WITH {{passengers}},
{{passenger_medians}},
{{passenger_modes}},
filled_texts AS (
    SELECT
        passenger_id,
        coalesce(p.full_name, m.full_name) AS full_name,
        coalesce(p.sex, m.sex) AS sex,
        coalesce(p.ticket, m.ticket) AS ticket,
        coalesce(p.cabin, m.cabin) AS cabin,
        coalesce(p.embarked, m.embarked) AS embarked
    FROM distinct_passengers p, mode_of m
),
tidy_texts AS (
    SELECT
        passenger_id,
        lower(regexp_replace(
            COLUMNS(* EXCLUDE (passenger_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ))
    FROM filled_texts
)
SELECT
    passenger_id, survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM filled_numbers JOIN tidy_texts USING (passenger_id)
WHERE least(survived, pclass, age, sibsp, parch, fare) >= 0
