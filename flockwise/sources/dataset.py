"""Schemas and a reader for a directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "points": "id bigint, x_val double, y_val double",
    "labelled_points": "pk_col bigint, x_val double, y_val double, clust_id int, segment string",
    "point_changes": (
        "change_id bigint, pk_col bigint, is_delete boolean, x_val double, y_val double, "
        "changed_at timestamp, loaded_at timestamp"
    ),
    "positions": (
        "position_id bigint, site_id bigint, person_id bigint, x_val double, y_val double, zone_no int, "
        "dwell_s int, seen_at timestamp, loaded_at timestamp, note string"
    ),
    "people": (
        "person_id bigint, badge_code string, site_id bigint, age int, height_cm decimal(4, 1), "
        "weight_kg double, daily_steps bigint, traits array<float>, known_group string"
    ),
    "sites": "site_id bigint, site_name string, k int",
    "site_centres": "site_id bigint, valid_from timestamp, clust_id int, clust_x_val double, clust_y_val double",
    "sheet_lines": "file_name string, line_no bigint, raw_line string",
    "boxes": "box_id bigint, n_rows bigint, x_min double, x_width double, y_min double, y_width double",
    "centres": "set_name string, clust_id int, clust_x_val double, clust_y_val double",
    "legend_names": "set_name string, clust_id int, legend string",
    "job_requests": (
        "request_id bigint, job string, tbl_name string, pk_col string, x_val_col string, y_val_col string, "
        "clust_col string, new_tbl_name string, k int"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
