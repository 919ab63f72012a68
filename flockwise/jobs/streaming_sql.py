"""What the jobs of :mod:`flockwise.jobs.streaming` hold once the whole feed has arrived, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import (
    ASSIGNED_AS_OF,
    FINITE,
    LATEST_CHANGES,
    assign_points,
    assigned_sightings,
    centre_set,
    to_utc,
)

_LIVE_POINTS = f"SELECT * FROM ({LATEST_CHANGES}) WHERE NOT is_delete AND {FINITE}"

STREAM_ASSIGN_NEAREST = f"SELECT position_id, site_id, seen_at, clust_id, dist FROM ({assigned_sightings('current')})"

STREAM_CLUSTER_COUNTS = f"""
SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start, clust_id, count(*) FILTER (NOT is_late) AS n,
    avg(dist) FILTER (NOT is_late) AS mean_dist, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(seen_at) > 3600000000 AS is_late FROM ({assigned_sightings("current")}))
GROUP BY ALL
"""

STREAM_RUNNING_CENTROIDS = f"""
SELECT clust_id, count(pk_col) AS n, avg(x_val) AS mean_x, avg(y_val) AS mean_y
FROM ({centre_set("rough")}) LEFT JOIN ({assign_points(_LIVE_POINTS, "pk_col", centre_set("rough"))}) USING (clust_id)
GROUP BY clust_id
"""

STREAM_LATEST_CLUSTER = f"""
SELECT person_id, position_id, seen_at, clust_id, lead(clust_id) OVER latest_first AS prev_clust_id
FROM ({assigned_sightings("current")}) WHERE person_id IS NOT NULL
WINDOW latest_first AS (PARTITION BY person_id ORDER BY seen_at DESC, position_id DESC)
QUALIFY row_number() OVER latest_first = 1
"""

STREAM_DRIFT_ALERTS = f"""
SELECT site_id, {to_utc("seen_at")}::DATE AS seen_day, count(dist) AS n, avg(dist) AS mean_dist
FROM ({ASSIGNED_AS_OF}) GROUP BY ALL HAVING n >= 5 AND mean_dist > 12
"""
