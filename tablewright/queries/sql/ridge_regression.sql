WITH {{records}},
penalty AS (SELECT 1 AS alpha),
{{score_fit}}
SELECT * FROM coefficients
