WITH {{passengers}},
{{passenger_modes}},
slots AS (
    SELECT
        column_name,
        value_text,
        row_number() OVER (
            ORDER BY list_position(['sex', 'embarked', 'cabin'], column_name), value_text
        ) - 1 AS slot
    FROM passenger_texts
    WHERE column_name IN ('sex', 'embarked', 'cabin')
    GROUP BY column_name, value_text
),
filled AS (
    SELECT
        passenger_id,
        coalesce(l.sex, m.sex) AS sex,
        coalesce(l.embarked, m.embarked) AS embarked,
        coalesce(l.cabin, m.cabin) AS cabin
    FROM late_passengers l, mode_of m
)
SELECT
    passenger_id,
    s.slot AS sex_slot,
    e.slot AS embarked_slot,
    c.slot AS cabin_slot,
    (SELECT count(*) FROM slots) AS n_slots
FROM filled
LEFT JOIN slots s ON s.column_name = 'sex' AND s.value_text = sex
LEFT JOIN slots e ON e.column_name = 'embarked' AND e.value_text = embarked
LEFT JOIN slots c ON c.column_name = 'cabin' AND c.value_text = cabin
