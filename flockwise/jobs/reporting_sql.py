"""What the jobs of :mod:`flockwise.jobs.reporting` return, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import (
    FINITE,
    LABELLED,
    SIGHTINGS,
    ZONED_SIGHTINGS,
    assigned_sightings,
    mean_distances,
)

CLUSTER_REPORT = f"""
SELECT 'Clustered' AS chart, row_number() OVER (ORDER BY clust_id, x_val) AS seq, clust_id,
    CASE WHEN clust_id <= 1 THEN 'Teachers' WHEN clust_id = 2 THEN 'Girls' ELSE 'Boys' END AS legend,
    x_val, arg_min(y_val, pk_col) AS y_val, count(*) AS n
FROM ({LABELLED}) GROUP BY clust_id, x_val
UNION ALL
SELECT 'Unclustered', row_number() OVER (ORDER BY x_val), NULL, 'People', x_val, arg_min(y_val, pk_col), count(*)
FROM labelled_points WHERE {FINITE} GROUP BY x_val
"""

NAME_CLUSTERS = """
SELECT pk_col, clust_id, coalesce(legend, 'Other') AS legend
FROM labelled_points LEFT JOIN (FROM legend_names WHERE set_name = 'short') USING (clust_id)
"""

CHART_DENSITY_GRID = f"""
WITH counts AS (
    SELECT least(floor(x_val), 99)::INT AS cell_x, least(floor(y_val), 99)::INT AS cell_y, zone_no, count(*) AS m
    FROM ({SIGHTINGS}) WHERE x_val BETWEEN 0 AND 100 AND y_val BETWEEN 0 AND 100 GROUP BY ALL
)
SELECT cell_x, cell_y, sum(m)::BIGINT AS n,
    first(zone_no ORDER BY m DESC, zone_no) FILTER (zone_no IS NOT NULL) AS top_zone_no,
    coalesce(max(m) FILTER (zone_no IS NOT NULL), 0) AS top_n
FROM counts GROUP BY cell_x, cell_y
"""

CLUSTER_PROFILES = f"""
WITH labelled AS ({assigned_sightings("current")}),
visitors AS (
    SELECT clust_id, count(person_id) AS n_people, avg(age) AS mean_age
    FROM (SELECT DISTINCT clust_id, person_id FROM labelled) LEFT JOIN people USING (person_id) GROUP BY clust_id
)
SELECT clust_id, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share, avg(x_val) AS mean_x,
    avg(y_val) AS mean_y, sqrt(var_pop(x_val) + var_pop(y_val)) AS radius, n_people, mean_age
FROM labelled JOIN visitors USING (clust_id) GROUP BY clust_id, n_people, mean_age
"""

CLUSTER_OUTLIERS = f"""
WITH measured AS (
    SELECT position_id, site_id, zone_no,
        sqrt(pow(x_val - avg(x_val) OVER zone, 2) + pow(y_val - avg(y_val) OVER zone, 2)) AS dist
    FROM ({ZONED_SIGHTINGS}) WINDOW zone AS (PARTITION BY site_id, zone_no)
)
SELECT *, sqrt(avg(dist * dist) OVER (PARTITION BY site_id, zone_no)) AS radius FROM measured
QUALIFY dist - 3 * radius > 1e-9
"""

CLUSTER_MEDOIDS = f"""
WITH best AS (
    SELECT * FROM ({mean_distances()}) WHERE other_clust_id = clust_id
    QUALIFY mean_dist <= min(mean_dist) OVER (PARTITION BY clust_id) + 1e-9
)
SELECT clust_id, pk_col, x_val, y_val, mean_dist, other_n AS n FROM best
QUALIFY pk_col = min(pk_col) OVER (PARTITION BY clust_id)
"""

CLUSTER_DISTANCES = f"""
WITH means AS (SELECT clust_id, other_clust_id, avg(mean_dist) AS mean_dist FROM ({mean_distances()}) GROUP BY ALL),
own AS (FROM means WHERE clust_id = other_clust_id)
SELECT m.*, if(m.mean_dist = 0, 1, (a.mean_dist + b.mean_dist) / 2 / m.mean_dist) AS overlap
FROM means m JOIN own a ON a.clust_id = m.clust_id JOIN own b ON b.clust_id = m.other_clust_id
WHERE m.clust_id < m.other_clust_id
"""
