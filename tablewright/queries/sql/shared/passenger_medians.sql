median_of AS (
    SELECT median(COLUMNS(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE)
    FROM distinct_passengers
),
filled_numbers AS (
    SELECT
        p.passenger_id,
        coalesce(p.survived, m.survived) AS survived,
        coalesce(p.pclass, m.pclass) AS pclass,
        coalesce(p.age, m.age) AS age,
        coalesce(p.sibsp, m.sibsp) AS sibsp,
        coalesce(p.parch, m.parch) AS parch,
        coalesce(p.fare, m.fare) AS fare
    FROM distinct_passengers p, median_of m
)
