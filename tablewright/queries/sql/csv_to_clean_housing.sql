WITH {{csv_lines}},
typed AS (
    SELECT
        {'file_id': file_id, 'line_no': line_no} AS place,
        field['price']::BIGINT AS price,
        field['area']::BIGINT AS area,
        field['bedrooms']::BIGINT AS bedrooms,
        field['bathrooms']::BIGINT AS bathrooms,
        field['stories']::BIGINT AS stories,
        field['parking']::BIGINT AS parking,
        [
            field['mainroad'], field['guestroom'], field['basement'], field['hotwaterheating'],
            field['airconditioning'], field['prefarea'], field['furnishingstatus']
        ] AS texts
    FROM csv_records
    WHERE dataset = 'housing' AND NOT list_has_any(
        non_integers, ['price', 'area', 'bedrooms', 'bathrooms', 'stories', 'parking']
    )
),
firsts AS (SELECT min(place) AS place, * EXCLUDE (place) FROM typed GROUP BY ALL),
numbers AS (
    SELECT
        place,
        coalesce(
            COLUMNS(* EXCLUDE (place, texts)),
            median(COLUMNS(* EXCLUDE (place, texts))::DOUBLE) OVER ()
        )
    FROM firsts
),
cells AS (SELECT place, unnest(texts) AS raw, generate_subscripts(texts, 1) AS slot FROM firsts),
modes AS (
    SELECT slot, raw AS fill FROM cells WHERE raw IS NOT NULL GROUP BY slot, raw
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, raw) = 1
),
tidy AS (
    SELECT
        place,
        list(
            lower(regexp_replace(coalesce(raw, fill), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            ORDER BY slot
        ) AS texts
    FROM cells JOIN modes USING (slot)
    GROUP BY place
)
SELECT
    place.file_id, place.line_no, price, area, bedrooms, bathrooms, stories,
    texts[1] AS mainroad, texts[2] AS guestroom, texts[3] AS basement, texts[4] AS hotwaterheating,
    texts[5] AS airconditioning, parking, texts[6] AS prefarea, texts[7] AS furnishingstatus
FROM numbers JOIN tidy USING (place)
WHERE least(price, area, bedrooms, bathrooms, stories, parking) >= 0
