"""What the jobs of :mod:`flockwise.jobs.scoring` return, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import (
    FINITE,
    ZONED_SIGHTINGS,
    assigned_sightings,
    mean_distances,
)

_SILHOUETTE_EXPR = "if(a = b, 0, (b - a) / greatest(a, b))"
_SEGMENTS = f"SELECT * REPLACE (segment AS clust_id) FROM labelled_points WHERE segment IS NOT NULL AND {FINITE}"


def _silhouette_samples_sql(distances_sql: str) -> str:
    return f"""
    SELECT *, {_SILHOUETTE_EXPR} AS s FROM (
        SELECT pk_col, clust_id, max(mean_dist) FILTER (other_clust_id = clust_id) AS a,
            min(mean_dist) FILTER (other_clust_id != clust_id) AS b
        FROM ({distances_sql}) GROUP BY ALL
    )
    """


COHESION = f"SELECT pk_col, clust_id, mean_dist AS a FROM ({mean_distances()}) WHERE other_clust_id = clust_id"

SEPARATION = f"SELECT pk_col, other_clust_id, mean_dist FROM ({mean_distances()}) WHERE other_clust_id != clust_id"

NEIGHBOR_CLUSTER = f"""
SELECT pk_col, min(other_clust_id) AS other_clust_id, b
FROM (SELECT *, min(mean_dist) OVER (PARTITION BY pk_col) AS b FROM ({SEPARATION}))
WHERE mean_dist <= b + 1e-9 GROUP BY pk_col, b
"""

SILHOUETTE_SAMPLES = f"{_silhouette_samples_sql(mean_distances())} WHERE b IS NOT NULL"

SILHOUETTE_SCORE = f"""
SELECT (SELECT count(DISTINCT clust_id) FROM labelled_points) AS k, avg(s) AS silhouette FROM ({SILHOUETTE_SAMPLES})
"""

_DISTANCES_EXCLUDING_SELF = f"""
SELECT * REPLACE (if(other_clust_id = clust_id, mean_dist * other_n / nullif(other_n - 1, 0), mean_dist) AS mean_dist)
FROM ({mean_distances(_SEGMENTS)})
"""

SILHOUETTE_TEXTBOOK = f"""
SELECT (SELECT count(DISTINCT segment) FROM labelled_points) AS k, avg(coalesce(s, 0)) AS silhouette
FROM ({_silhouette_samples_sql(_DISTANCES_EXCLUDING_SELF)}) WHERE b IS NOT NULL
"""

SILHOUETTE_BY_CLUSTER = f"""
SELECT clust_id, count(*) AS n, count(*) FILTER (s < -1e-9) AS n_negative,
    avg(s) AS mean_s, min(s) AS min_s, median(s) AS median_s, max(s) AS max_s
FROM ({SILHOUETTE_SAMPLES}) GROUP BY clust_id
"""

_PEOPLE_BY_SITE = """
SELECT person_id AS pk_col, age::DOUBLE AS x_val, height_cm::DOUBLE AS y_val, site_id AS clust_id FROM people
WHERE age IS NOT NULL AND height_cm IS NOT NULL AND site_id IS NOT NULL
"""

SILHOUETTE_MANY_LABELS = f"""
SELECT pk_col AS person_id, clust_id AS site_id, a, b, s
FROM ({_silhouette_samples_sql(mean_distances(_PEOPLE_BY_SITE))}) WHERE b IS NOT NULL
"""

REVIEW_LABELS_BY_NEIGHBORS = f"""
WITH usable AS (SELECT * FROM labelled_points WHERE {FINITE}),
candidates AS (
    SELECT p.pk_col, q.clust_id AS vote, sqrt(pow(p.x_val - q.x_val, 2) + pow(p.y_val - q.y_val, 2)) AS dist
    FROM usable p JOIN usable q ON p.pk_col != q.pk_col AND q.clust_id IS NOT NULL
),
reaches AS (SELECT pk_col, list_max(min(dist, 10)) AS reach FROM candidates GROUP BY pk_col),
tallies AS (
    SELECT pk_col, reach, vote, count(*) AS n FROM candidates JOIN reaches USING (pk_col)
    WHERE dist <= reach + 1e-9 GROUP BY ALL
),
polls AS (
    SELECT pk_col, reach, sum(n)::BIGINT AS total, first(vote ORDER BY n DESC, vote) AS winner, max(n) AS most
    FROM tallies GROUP BY ALL
)
SELECT pk_col, clust_id, reach, coalesce(total, 0) AS n_neighbors, winner AS voted_clust_id,
    coalesce(most, 0) AS n_votes,
    CASE WHEN clust_id IS NULL THEN 'unlabelled' WHEN winner != clust_id AND 2 * most > total THEN 'doubtful'
        ELSE 'kept' END AS status
FROM usable LEFT JOIN polls USING (pk_col)
"""

_VECTOR_DISTANCES = """
WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
)
SELECT p.vec_id AS pk_col, p.label AS clust_id, q.label AS other_clust_id,
    avg(list_distance(p.vector, q.vector)) AS mean_dist
FROM vectors p, vectors q GROUP BY ALL
"""

SILHOUETTE_MANY_FEATURES = f"""
SELECT clust_id AS label, count(*) AS n, avg(s) AS silhouette FROM ({_silhouette_samples_sql(_VECTOR_DISTANCES)}) GROUP BY clust_id
"""

_ZONE_STATS = f"""
WITH offsets AS (
    SELECT site_id, zone_no, avg(x_val) OVER zone AS mean_x, avg(y_val) OVER zone AS mean_y,
        pow(x_val - mean_x, 2) + pow(y_val - mean_y, 2) AS d2
    FROM ({ZONED_SIGHTINGS}) WINDOW zone AS (PARTITION BY site_id, zone_no)
)
SELECT site_id, zone_no, count(*) AS n, min(mean_x) AS mean_x, min(mean_y) AS mean_y,
    avg(d2) AS variance, avg(sqrt(d2)) AS spread
FROM offsets GROUP BY site_id, zone_no
"""

SILHOUETTE_SQUARED = f"""
WITH measured AS (
    SELECT site_id, position_id, p.zone_no, z.zone_no = p.zone_no AS is_own,
        pow(x_val - mean_x, 2) + pow(y_val - mean_y, 2) + variance AS mean_d2
    FROM ({ZONED_SIGHTINGS}) p JOIN ({_ZONE_STATS}) z USING (site_id)
), samples AS (
    SELECT site_id, position_id, zone_no, max(mean_d2) FILTER (is_own) AS a, min(mean_d2) FILTER (NOT is_own) AS b
    FROM measured GROUP BY ALL
)
SELECT site_id, count(*) AS n, count(DISTINCT zone_no) AS k, avg({_SILHOUETTE_EXPR}) AS silhouette FROM samples GROUP BY site_id
"""

VALIDITY_INDICES = f"""
WITH zones AS ({_ZONE_STATS}),
middles AS (SELECT site_id, avg(x_val) AS site_x, avg(y_val) AS site_y FROM ({ZONED_SIGHTINGS}) GROUP BY site_id),
sums AS (
    SELECT site_id, sum(n)::BIGINT AS n, count(*) AS k, sum(n * variance) AS w,
        sum(n * (pow(mean_x - site_x, 2) + pow(mean_y - site_y, 2))) AS b
    FROM zones JOIN middles USING (site_id) GROUP BY site_id
), ratios AS (
    SELECT site_id, zone_no, max(spreads / apart) AS worst, min(apart) AS closest
    FROM (
        SELECT site_id, p.zone_no, p.spread + q.spread AS spreads,
            sqrt(pow(p.mean_x - q.mean_x, 2) + pow(p.mean_y - q.mean_y, 2)) AS apart
        FROM zones p JOIN zones q USING (site_id) WHERE p.zone_no != q.zone_no
    ) GROUP BY ALL
)
SELECT site_id, n, k, if(k > 1 AND w >= 1e-9, (b / (k - 1)) / (w / (n - k)), NULL) AS calinski_harabasz,
    if(min(closest) > 1e-9, avg(worst), NULL) AS davies_bouldin
FROM sums LEFT JOIN ratios USING (site_id) GROUP BY site_id, n, k, w, b
"""

LABEL_AGREEMENT = f"""
WITH cells AS (
    SELECT clust_id, zone_no, count(*) AS m FROM ({assigned_sightings("current")})
    WHERE zone_no IS NOT NULL GROUP BY ALL
), by_centre AS (SELECT sum(m) AS m, max(m) AS top FROM cells GROUP BY clust_id),
by_zone AS (SELECT sum(m) AS m FROM cells GROUP BY zone_no),
pairs AS (
    SELECT coalesce(sum(m), 0)::BIGINT AS n, n * (n - 1) / 2 AS t, sum(m * (m - 1) / 2) AS c,
        (SELECT sum(m * (m - 1) / 2) FROM by_centre) AS a, (SELECT sum(m * (m - 1) / 2) FROM by_zone) AS b
    FROM cells
)
SELECT n, (t - a - b + 2 * c) / nullif(t, 0) AS rand_index,
    (c - a * b / nullif(t, 0)) / nullif((a + b) / 2 - a * b / nullif(t, 0), 0) AS adjusted_rand,
    (SELECT sum(top) FROM by_centre) / nullif(n, 0) AS purity
FROM pairs
WHERE EXISTS (FROM centres WHERE set_name = 'current' AND isfinite(clust_x_val) AND isfinite(clust_y_val))
"""
