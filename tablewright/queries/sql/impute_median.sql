WITH {{passengers}},
{{passenger_medians}}
SELECT
    f.* EXCLUDE (survived),
    (
        list_count([f.pclass, f.age, f.sibsp, f.parch, f.fare])
        - list_count([p.pclass, p.age, p.sibsp, p.parch, p.fare])
    )::INT AS n_filled
FROM filled_numbers f JOIN distinct_passengers p USING (passenger_id)
