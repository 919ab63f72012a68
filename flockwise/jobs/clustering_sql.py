"""What the jobs of :mod:`flockwise.jobs.clustering` return, where DuckDB SQL can state it."""

from flockwise.jobs.inputs_sql import POINTS, assign_points, centre_set

SAVE_CLUSTERS_ONCE = f"""
SELECT pk_col, x_val, y_val, clust_id, true AS first_saved, false AS second_saved
FROM ({assign_points(POINTS, "pk_col", centre_set("rough"))})
"""
