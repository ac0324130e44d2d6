WITH homes AS (SELECT * FROM housing),
{{trimmed_homes}}
SELECT * FROM trimmed_homes
