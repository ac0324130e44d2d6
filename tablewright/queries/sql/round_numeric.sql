WITH {{passengers}}
SELECT
    passenger_id,
    survived,
    pclass,
    round_even(age * 100, 0) / 100 AS age,
    sibsp,
    parch,
    round_even(fare * 100, 0) / 100 AS fare
FROM passengers
