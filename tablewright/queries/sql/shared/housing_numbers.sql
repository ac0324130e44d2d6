housing_numbers AS (
    SELECT row_no, column_name, x::DOUBLE AS x
    FROM housing UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (price, area, bedrooms, bathrooms, stories, parking)
    )
)
