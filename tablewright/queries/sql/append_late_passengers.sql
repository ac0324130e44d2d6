WITH {{passengers}},
{{late}}
SELECT *, false AS is_new FROM distinct_passengers
UNION ALL
SELECT *, true FROM (FROM late EXCEPT FROM passengers)
