"""Collect small DataFrames to the driver and create DataFrames from local rows, using Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` if it has at most ``limit`` rows, else return ``None``. Fetches at most ``limit + 1`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def to_nullable_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema with every column nullable."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(struct.toNullable())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted centres. Reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), schema=to_nullable_arrow_schema(schema)),
        schema,
    )
