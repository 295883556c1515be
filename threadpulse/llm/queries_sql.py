"""Independent DuckDB reference implementations of the queries that can be expressed in SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM numbered),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
boilerplate AS (
    SELECT key, max(doc_id) AS keeper FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5),
judged AS (
    SELECT k.*, b.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed k LEFT JOIN boilerplate b ON k.key = b.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98),
reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON r.other = l.vec_id)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
       vec_id = component_id AS kept
FROM reachable r GROUP BY vec_id
"""

_ASSIGN_CLUSTERS_CTE = """
assigned{n} AS MATERIALIZED (
    SELECT vec_id, v, cluster, list_sum(list_transform(list_zip(v, c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
    FROM vectors, centroids{n} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, cluster) = 1)"""

_UPDATE_CENTROIDS_CTES = """
sums{n} AS (
    SELECT cluster, axis, sum(x) AS total, count(*) AS size
    FROM (SELECT cluster, unnest(v) AS x, generate_subscripts(v, 1) AS axis FROM assigned{n}) GROUP BY ALL),
means{n} AS (
    SELECT cluster, list(total // size - (total % size < 0)::INT ORDER BY axis) AS mean FROM sums{n} GROUP BY cluster),
centroids{following} AS MATERIALIZED (
    SELECT cluster, coalesce(mean::BIGINT[], c) AS c FROM centroids{n} LEFT JOIN means{n} USING (cluster))"""

_LLOYD_ITERATION_CTES = ",".join(
    f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTES}".format(n=n, following=n + 1)
    for n in range(5)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
centroids0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id))::INT - 1 AS cluster, v AS c FROM vectors
    QUALIFY cluster < 40),{_LLOYD_ITERATION_CTES},{_ASSIGN_CLUSTERS_CTE.format(n=5)}
SELECT vec_id, cluster, d::BIGINT AS distance, (sum(d) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(d) OVER ())::BIGINT AS inertia, sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned5 JOIN centroids5 USING (cluster)
"""
