WITH {{records}},
cells AS MATERIALIZED (
    FROM (SELECT *, row_number() OVER () AS id FROM distinct_records)
    UNPIVOT INCLUDE NULLS (x FOR name IN (study_hours, attendance, assignment_score))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS r
FROM cells a JOIN cells b USING (id)
GROUP BY a.name, b.name
