"""What the jobs of :mod:`flockwise.jobs.assigning` return, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import (
    ASSIGNED_AS_OF,
    SIGHTINGS,
    ZONED_SIGHTINGS,
    assigned_sightings,
    centre_set,
    rank_centres,
)

CENTROIDS = f"""
SELECT id::INT AS clust_id, avg(x_val) AS clust_x_val, avg(y_val) AS clust_y_val, count(position_id) AS n
FROM range(1, 9) ids(id) LEFT JOIN ({ZONED_SIGHTINGS}) ON zone_no = id
GROUP BY id
"""

EMPTY_CLUSTERS = f"""
SELECT site_id, unnest([1, 2, 3, 4, 5, 6]) AS clust_id FROM sites
EXCEPT
SELECT site_id, zone_no FROM ({ZONED_SIGHTINGS})
"""

ASSIGN_NEAREST = (
    f"SELECT position_id, clust_id, dist FROM ({assigned_sightings('current')})"
)

ASSIGN_NEAREST_LARGE_K = f"""
WITH measured AS NOT MATERIALIZED (
    SELECT position_id, clust_id, x_val - clust_x_val AS dx, y_val - clust_y_val AS dy, dx * dx + dy * dy AS d2
    FROM ({SIGHTINGS}), ({centre_set("fine")})
)
SELECT position_id, min(clust_id) AS clust_id, sqrt(d2) AS dist
FROM measured JOIN (SELECT position_id, min(d2) AS d2 FROM measured GROUP BY 1) USING (position_id, d2)
GROUP BY position_id, d2
"""

ASSIGN_SITE_CENTRES_AS_OF = (
    f"SELECT position_id, site_id, valid_from, clust_id, dist FROM ({ASSIGNED_AS_OF})"
)

BORDERLINE_POINTS = f"""
WITH ranked AS ({rank_centres(SIGHTINGS, "position_id", centre_set("proposed"))})
SELECT position_id, a.clust_id, a.dist, b.clust_id AS other_clust_id, b.dist AS other_dist
FROM ranked a JOIN ranked b USING (position_id)
WHERE a.place = 1 AND b.place = 2 AND a.dist >= 0.9 * b.dist
"""
