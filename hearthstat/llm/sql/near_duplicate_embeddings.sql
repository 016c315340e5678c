-- Each embedding's links and group, from the cosines of all pairs.
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors one JOIN vectors other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.components, other.components) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
