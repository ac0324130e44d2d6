WITH {{passengers}}
SELECT
    passenger_id,
    coalesce(age, fill) AS age,
    coalesce(fare, fill) AS fare,
    if(fill IS NULL, 0, 2 - list_count([p.age, p.fare]))::INT AS n_filled
FROM distinct_passengers p, (SELECT median(fare) AS fill FROM distinct_passengers)
