SELECT
    row_no,
    price,
    area,
    price / nullif(area + 1, 0) AS price_per_area,
    CASE
        WHEN price IS NULL THEN NULL
        WHEN low = high THEN 'Medium'
        WHEN 3 * (price - low) <= high - low THEN 'Low'
        WHEN 3 * (price - low) <= 2 * (high - low) THEN 'Medium'
        ELSE 'High'
    END AS category
FROM housing, (SELECT min(price) AS low, max(price) AS high FROM housing)
