"""Generate synthetic points with known clusters, for demos and load tests of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.functions.draws import DEFAULT_SEED, uniform
from flockwise.functions.numeric import all_finite
from flockwise.plans.bounded import collect_if_small, create_small_dataframe
from flockwise.plans.limits import task_count
from flockwise.plans.ordering import with_offset
from flockwise.sources.dataset import SCHEMAS

# Demo dataset: three clusters, plus outliers spread over the whole area.
DEMO_BOXES = (
    {"box_id": 1, "n_rows": 75, "x_min": 0, "x_width": 30, "y_min": 0, "y_width": 30},
    {"box_id": 2, "n_rows": 75, "x_min": 80, "x_width": 20, "y_min": 0, "y_width": 30},
    {"box_id": 3, "n_rows": 20, "x_min": 40, "x_width": 20, "y_min": 75, "y_width": 20},
    {"box_id": 4, "n_rows": 10, "x_min": 0, "x_width": 100, "y_min": 0, "y_width": 100},
)
DEMO_ROWS = sum(box["n_rows"] for box in DEMO_BOXES)

_ROWS_PER_CHUNK = 65_536
_MAX_COLLECTED_BOXES = 10_000


def demo_boxes(spark: SparkSession, scale: int = 1) -> DataFrame:
    """Return the bounding boxes of the demo dataset, with each row count multiplied by ``scale``."""
    return create_small_dataframe(
        spark,
        ({**box, "n_rows": box["n_rows"] * scale} for box in DEMO_BOXES),
        SCHEMAS["boxes"],
    )


def generate_points(boxes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``n_rows`` points uniformly from each box, returning ``(id, box_id, x_val, y_val)``.

    Ids are consecutive from 1 in ``box_id`` order, and each point is deterministic given its id and the seed.
    Boxes with a null or non-finite field, a negative width or no rows are skipped. Large boxes are split into
    chunks so they are generated in parallel.
    """
    finite_boxes = boxes.where(all_finite("x_min", "x_width", "y_min", "y_width"))
    valid_boxes = finite_boxes.where("n_rows >= 1 AND x_width >= 0 AND y_width >= 0")
    chunk_start_expr = f"explode(sequence(offset + 1, offset + n_rows, {_ROWS_PER_CHUNK}L)) AS first_id"
    id_expr = f"explode(sequence(first_id, least(first_id + {_ROWS_PER_CHUNK - 1}, offset + n_rows))) AS id"
    coord_exprs = (
        f"{axis}_min + {uniform(seed, axis, 'id')} * {axis}_width AS {axis}_val"
        for axis in "xy"
    )
    return (
        _with_row_offsets(valid_boxes)
        .selectExpr("*", chunk_start_expr)
        .repartition(task_count(boxes.sparkSession), "first_id")
        .selectExpr("*", id_expr)
        .selectExpr("id", "box_id", *coord_exprs)
    )


def _with_row_offsets(boxes: DataFrame) -> DataFrame:
    collected = collect_if_small(boxes, _MAX_COLLECTED_BOXES)
    if collected is None:
        return with_offset(boxes, ["box_id"], "n_rows")
    n_rows = (collected := collected.sort_by("box_id"))["n_rows"].to_numpy()
    return boxes.sparkSession.createDataFrame(
        collected.append_column("offset", [n_rows.cumsum() - n_rows])
    )
