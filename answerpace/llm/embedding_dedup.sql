WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id) WHERE origin < other_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
