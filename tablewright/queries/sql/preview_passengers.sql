WITH {{passengers}}
SELECT
    row_number() OVER (ORDER BY passenger_id)::INT AS row_pos,
    *,
    count(*) OVER () AS n_rows,
    12 AS n_columns
FROM passengers
QUALIFY row_pos <= 5
