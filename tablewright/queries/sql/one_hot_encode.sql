WITH known AS (
    SELECT 1 AS column_no, embarked AS value_text FROM passenger_list
    UNION SELECT 2, cabin FROM passenger_list
    UNION SELECT 3, ticket FROM passenger_list
),
slots AS (
    SELECT *, row_number() OVER (ORDER BY column_no, value_text NULLS LAST) - 1 AS slot FROM known
)
SELECT
    passenger_id,
    e.slot AS embarked_slot,
    c.slot AS cabin_slot,
    t.slot AS ticket_slot,
    (SELECT count(*) FROM slots) AS n_slots
FROM late_passengers
LEFT JOIN slots e ON e.column_no = 1 AND e.value_text IS NOT DISTINCT FROM embarked
LEFT JOIN slots c ON c.column_no = 2 AND c.value_text IS NOT DISTINCT FROM cabin
LEFT JOIN slots t ON t.column_no = 3 AND t.value_text IS NOT DISTINCT FROM ticket
