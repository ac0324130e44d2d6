passenger_texts AS (
    SELECT passenger_id, column_name, value_text
    FROM distinct_passengers UNPIVOT (
        value_text FOR column_name IN (full_name, sex, ticket, cabin, embarked)
    )
),
modes AS (
    SELECT column_name, value_text
    FROM passenger_texts
    GROUP BY column_name, value_text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) = 1
),
mode_of AS (
    PIVOT modes ON column_name IN ('full_name', 'sex', 'ticket', 'cabin', 'embarked')
    USING any_value(value_text)
)
