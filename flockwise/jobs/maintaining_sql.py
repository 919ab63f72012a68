"""What the jobs of :mod:`flockwise.jobs.maintaining` return, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import (
    FINITE,
    LABEL_MEANS,
    LATEST_CHANGES,
    SIGHTINGS,
    ZONED_SIGHTINGS,
    assign_points,
    assigned_sightings,
    to_utc,
)

_VALID_POINTS = f"SELECT pk_col, x_val, y_val FROM labelled_points WHERE {FINITE}"
_UPSERTED_POINTS = f"SELECT pk_col, x_val, y_val FROM ({LATEST_CHANGES}) WHERE NOT is_delete AND {FINITE}"

RELABEL_STORED_TABLE = f"""
SELECT pk_col, stored.clust_id AS old_clust_id, coalesce(nearest.clust_id, stored.clust_id) AS clust_id
FROM labelled_points stored LEFT JOIN ({assign_points(_VALID_POINTS, "pk_col", LABEL_MEANS)}) nearest USING (pk_col)
"""

MERGE_POINT_CHANGES = f"""
SELECT pk_col, x_val, y_val, clust_id, 'kept' AS origin
FROM labelled_points WHERE {FINITE} AND pk_col NOT IN (SELECT pk_col FROM point_changes)
UNION ALL
SELECT p.*, clust_id, if(pk_col IN (SELECT pk_col FROM ({_VALID_POINTS})), 'updated', 'inserted')
FROM ({_UPSERTED_POINTS}) p LEFT JOIN ({assign_points(_UPSERTED_POINTS, "pk_col", LABEL_MEANS)}) USING (pk_col)
"""

COMPARE_SITE_VERSIONS = f"""
WITH versions AS (
    SELECT *, lag(valid_from) OVER site AS prev_from, lead(valid_from) OVER site AS next_from
    FROM (SELECT DISTINCT site_id, valid_from FROM site_centres)
    WINDOW site AS (PARTITION BY site_id ORDER BY valid_from)
), measured AS (
    SELECT position_id, valid_from, sqrt(min(pow(x_val - clust_x_val, 2) + pow(y_val - clust_y_val, 2))) AS dist
    FROM ({SIGHTINGS}) JOIN site_centres USING (site_id)
    WHERE isfinite(clust_x_val) AND isfinite(clust_y_val)
    GROUP BY ALL
)
SELECT v.site_id, v.valid_from, count(s.position_id) AS n, max(seen_at) AS last_seen,
    avg(own.dist) AS mean_dist, avg(prev.dist) AS prev_mean_dist
FROM versions v
LEFT JOIN ({SIGHTINGS}) s
    ON s.site_id = v.site_id AND seen_at >= v.valid_from AND (next_from IS NULL OR seen_at < next_from)
LEFT JOIN measured own ON own.position_id = s.position_id AND own.valid_from = v.valid_from
LEFT JOIN measured prev ON prev.position_id = s.position_id AND prev.valid_from = prev_from
GROUP BY ALL
"""

REVERT_WORSE_SITES = f"""
WITH latest AS (
    SELECT *, n >= 5 AND coalesce(mean_dist > 1.1 * prev_mean_dist, prev_mean_dist IS NOT NULL) AS reverted
    FROM ({COMPARE_SITE_VERSIONS})
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY site_id)
), aged AS (SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY valid_from DESC) AS age FROM site_centres)
SELECT site_id, if(reverted, last_seen + INTERVAL 1 SECOND, latest.valid_from) AS valid_from,
    clust_id, clust_x_val, clust_y_val, reverted
FROM latest JOIN aged USING (site_id)
WHERE age = if(reverted, 2, 1)
"""

SNAPSHOT_DIFF = """
WITH aged AS (SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY valid_from DESC) AS age FROM site_centres)
SELECT site_id, clust_id, if(min(age) = 1, 'new', 'old') AS side, clust_x_val, clust_y_val
FROM aged WHERE age <= 2 AND site_id IN (SELECT site_id FROM aged WHERE age = 2)
GROUP BY site_id, clust_id, clust_x_val, clust_y_val HAVING count(*) = 1
"""

CLUSTER_MIGRATION = f"""
SELECT a.clust_id AS old_clust_id, b.clust_id AS new_clust_id, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY a.clust_id) AS share,
    avg(a.dist) AS mean_old_dist, avg(b.dist) AS mean_new_dist
FROM ({assigned_sightings("current")}) a JOIN ({assigned_sightings("proposed")}) b USING (position_id)
GROUP BY a.clust_id, b.clust_id
"""

CENTRE_DRIFT = f"""
WITH weeks AS (
    SELECT site_id, zone_no, date_trunc('week', {to_utc("seen_at")})::DATE AS week_start, count(*) AS n,
        avg(x_val) AS clust_x_val, avg(y_val) AS clust_y_val
    FROM ({ZONED_SIGHTINGS}) GROUP BY ALL
)
SELECT *, lag(week_start) OVER zone AS prev_week_start,
    sqrt(pow(clust_x_val - lag(clust_x_val) OVER zone, 2) + pow(clust_y_val - lag(clust_y_val) OVER zone, 2)) AS moved
FROM weeks WINDOW zone AS (PARTITION BY site_id, zone_no ORDER BY week_start)
"""
