"""DuckDB SQL fragments for inputs and steps shared across jobs. Each fragment is a subquery body."""

from __future__ import annotations

FINITE = "isfinite(x_val) AND isfinite(y_val)"
POINTS = f"SELECT id AS pk_col, x_val, y_val FROM points WHERE {FINITE}"
LABELLED = f"SELECT pk_col, x_val, y_val, clust_id FROM labelled_points WHERE clust_id IS NOT NULL AND {FINITE}"
LABEL_MEANS = f"SELECT clust_id, avg(x_val) AS clust_x_val, avg(y_val) AS clust_y_val FROM ({LABELLED}) GROUP BY 1"
SIGHTINGS = f"SELECT DISTINCT * EXCLUDE (note) FROM positions WHERE {FINITE}"
ZONED_SIGHTINGS = f"{SIGHTINGS} AND zone_no IS NOT NULL"

LATEST_CHANGES = """
SELECT * FROM point_changes
QUALIFY row_number() OVER (PARTITION BY pk_col ORDER BY changed_at DESC, change_id DESC) = 1
"""

_SQUARED_DISTANCE_TO_CENTRE = (
    "pow(p.x_val - c.clust_x_val, 2) + pow(p.y_val - c.clust_y_val, 2)"
)

ASSIGNED_AS_OF = f"""
SELECT p.*, c.clust_id, sqrt({_SQUARED_DISTANCE_TO_CENTRE}) AS dist
FROM (
    SELECT s.*, v.valid_from
    FROM ({SIGHTINGS}) s
    ASOF LEFT JOIN (SELECT DISTINCT site_id, valid_from FROM site_centres) v
        ON s.site_id = v.site_id AND s.seen_at >= v.valid_from
) p
LEFT JOIN (SELECT * FROM site_centres WHERE isfinite(clust_x_val) AND isfinite(clust_y_val)) c
    ON p.site_id = c.site_id AND p.valid_from = c.valid_from
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY {_SQUARED_DISTANCE_TO_CENTRE}, c.clust_id) = 1
"""


def centre_set(set_name: str) -> str:
    """Build a query for the centres in the given set that have finite coordinates."""
    return f"SELECT * FROM centres WHERE set_name = '{set_name}' AND isfinite(clust_x_val) AND isfinite(clust_y_val)"


def rank_centres(points_sql: str, key_col: str, centres_sql: str) -> str:
    """Build a cross join of points and centres with ``clust_id``, ``dist`` and the distance rank ``place``."""
    return f"""
    SELECT p.*, c.clust_id, sqrt({_SQUARED_DISTANCE_TO_CENTRE}) AS dist,
        row_number() OVER (PARTITION BY p.{key_col} ORDER BY {_SQUARED_DISTANCE_TO_CENTRE}, c.clust_id) AS place
    FROM ({points_sql}) p, ({centres_sql}) c
    """


def assign_points(points_sql: str, key_col: str, centres_sql: str) -> str:
    """Build a query that adds the nearest centre's ``clust_id`` and ``dist`` to each point."""
    return f"SELECT * EXCLUDE (place) FROM ({rank_centres(points_sql, key_col, centres_sql)}) WHERE place = 1"


def assigned_sightings(set_name: str) -> str:
    """Build a query that assigns each sighting to its nearest centre in the given set."""
    return assign_points(SIGHTINGS, "position_id", centre_set(set_name))


def mean_distances(labelled_sql: str = LABELLED) -> str:
    """Build a brute-force query for each point's ``mean_dist`` to each cluster."""
    return f"""
    SELECT p.pk_col, p.x_val, p.y_val, p.clust_id, q.clust_id AS other_clust_id, count(*) AS other_n,
        avg(sqrt(pow(p.x_val - q.x_val, 2) + pow(p.y_val - q.y_val, 2))) AS mean_dist
    FROM ({labelled_sql}) p, ({labelled_sql}) q
    GROUP BY ALL
    """


def to_utc(timestamp: str) -> str:
    """Build an expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"
