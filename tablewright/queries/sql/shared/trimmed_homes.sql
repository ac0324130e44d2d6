by_price AS (
    SELECT h.* FROM homes h, (SELECT quantile_cont(price::DOUBLE, [.25, .75]) q FROM homes)
    WHERE price BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_area AS (
    SELECT h.* FROM by_price h, (SELECT quantile_cont(area::DOUBLE, [.25, .75]) q FROM by_price)
    WHERE area BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_beds AS (
    SELECT h.* FROM by_area h, (SELECT quantile_cont(bedrooms::DOUBLE, [.25, .75]) q FROM by_area)
    WHERE bedrooms BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_baths AS (
    SELECT h.* FROM by_beds h, (SELECT quantile_cont(bathrooms::DOUBLE, [.25, .75]) q FROM by_beds)
    WHERE bathrooms BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_floors AS (
    SELECT h.* FROM by_baths h, (SELECT quantile_cont(stories::DOUBLE, [.25, .75]) q FROM by_baths)
    WHERE stories BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
trimmed_homes AS (
    SELECT h.*
    FROM by_floors h, (SELECT quantile_cont(parking::DOUBLE, [.25, .75]) q FROM by_floors)
    WHERE parking BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
)
