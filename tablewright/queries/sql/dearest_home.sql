SELECT *, price / nullif(area + 1, 0) AS price_per_area
FROM housing
ORDER BY price_per_area DESC NULLS LAST, row_no
LIMIT 1
