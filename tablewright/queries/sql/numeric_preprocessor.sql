WITH {{passengers}},
{{late}},
{{passenger_medians}},
mean_of AS (SELECT avg(COLUMNS(*)) FROM filled_numbers),
deviation_of AS (SELECT coalesce(nullif(stddev_pop(COLUMNS(*)), 0), 1) FROM filled_numbers)
SELECT
    l.passenger_id,
    (coalesce(l.pclass, m.pclass) - c.pclass) / d.pclass AS pclass,
    (coalesce(l.age, m.age) - c.age) / d.age AS age,
    (coalesce(l.sibsp, m.sibsp) - c.sibsp) / d.sibsp AS sibsp,
    (coalesce(l.parch, m.parch) - c.parch) / d.parch AS parch,
    (coalesce(l.fare, m.fare) - c.fare) / d.fare AS fare
FROM late l, median_of m, mean_of c, deviation_of d
