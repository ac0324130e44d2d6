WITH {{records}},
penalty AS (SELECT 0 AS alpha),
{{score_fit}}
SELECT * FROM coefficients
