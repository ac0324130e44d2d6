WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), pairs AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
), links AS MATERIALIZED (
    SELECT one, other FROM pairs WHERE one != other AND cosine >= 0.93
), reached(vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
