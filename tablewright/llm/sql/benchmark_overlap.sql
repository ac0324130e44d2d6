WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_no FROM texts
), words AS (
    SELECT is_item, id, text_no, len(parts) AS n,
        unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM numbered
), stretches AS MATERIALIZED (
    SELECT is_item, id, n, place, list(word) OVER ten AS stretch FROM words
    WINDOW ten AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT id AS item_id, stretch FROM stretches WHERE is_item AND place <= greatest(n - 9, 1)
), tried AS (
    SELECT id, place, stretch[:width] AS stretch
    FROM stretches, (SELECT DISTINCT len(stretch) AS width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(stretch))) AS hit
    FROM tried JOIN windows USING (stretch)
)
SELECT id AS doc_id, len(parts) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(parts)
