WITH {{passengers}},
{{late}},
{{passenger_medians}},
{{passenger_modes}},
mean_of AS (SELECT avg(COLUMNS(*)) FROM filled_numbers),
deviation_of AS (SELECT coalesce(nullif(stddev_pop(COLUMNS(*)), 0), 1) FROM filled_numbers),
values_of AS (
    SELECT list_sort(list_distinct(list(COLUMNS(['sex', 'embarked'])))) FROM distinct_passengers
)
SELECT
    l.passenger_id,
    (coalesce(l.age, m.age) - c.age) / d.age AS age_scaled,
    (coalesce(l.fare, m.fare) - c.fare) / d.fare AS fare_scaled,
    list_position(v.sex, coalesce(l.sex, t.sex))::BIGINT - 1 AS sex_slot,
    list_position(v.embarked, coalesce(l.embarked, t.embarked))::BIGINT - 1 AS embarked_slot
FROM late l, median_of m, mean_of c, deviation_of d, mode_of t, values_of v
