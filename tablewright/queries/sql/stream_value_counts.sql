SELECT column_name, value_text, count(*) AS n_rows
FROM (SELECT survived::VARCHAR AS survived, embarked, ticket FROM passenger_list)
UNPIVOT (value_text FOR column_name IN (survived, embarked, ticket))
GROUP BY column_name, value_text
