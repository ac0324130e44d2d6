WITH cells AS (
    SELECT
        row_no,
        column_name,
        lower(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS own_value
    FROM housing UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        mainroad, guestroom, basement, hotwaterheating, airconditioning, prefarea, furnishingstatus
    ))
),
features AS (
    SELECT column_name, own_value AS value_text, count(*) OVER own = 2 AS is_binary
    FROM (SELECT DISTINCT column_name, own_value FROM cells WHERE own_value IS NOT NULL)
    WINDOW own AS (PARTITION BY column_name)
    QUALIFY own_value > min(own_value) OVER own
)
SELECT
    row_no,
    if(is_binary, column_name, column_name || '_' || value_text) AS feature,
    if(is_binary, 'binary', 'dummy') AS encoding_rule,
    if(is_binary, own_value = value_text, own_value IS NOT DISTINCT FROM value_text)::INT AS encoded
FROM cells JOIN features USING (column_name)
