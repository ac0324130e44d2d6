WITH {{passengers}},
{{passenger_modes}},
filled AS (
    SELECT
        passenger_id,
        coalesce(p.full_name, m.full_name) AS full_name,
        coalesce(p.sex, m.sex) AS sex,
        coalesce(p.ticket, m.ticket) AS ticket,
        coalesce(p.cabin, m.cabin) AS cabin,
        coalesce(p.embarked, m.embarked) AS embarked,
        list_count([p.full_name, p.sex, p.ticket, p.cabin, p.embarked]) AS n_given
    FROM distinct_passengers p, mode_of m
)
SELECT
    * EXCLUDE (n_given),
    (list_count([full_name, sex, ticket, cabin, embarked]) - n_given)::INT AS n_filled
FROM filled
