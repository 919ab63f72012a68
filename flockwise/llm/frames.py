"""DataFrame steps that the text operators share."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import join_lookup


def annotate(
    rows: DataFrame,
    source: str,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. Only ``source`` is sent to Python.

    ``compute`` runs once per task. It takes batches of ``source`` and yields the new columns block by block.
    """
    fields = list(to_nullable_arrow_schema(schema))

    def as_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    as_structs.__name__ = compute.__name__
    packed = f"_{uuid.uuid4().hex}"
    computed = rows.withColumn(
        packed, F.arrow_udf(as_structs, StructType.fromDDL(schema))(source)
    )
    return computed.withColumns(
        {field.name: F.col(packed)[field.name] for field in fields}
    ).drop(packed)


def share[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size, and return the function by which a task gets it.

    The model's classes travel with it, so executors need no copy of the package.
    """
    arrays: list[pickle.PickleBuffer] = []
    rest = cloudpickle.dumps(model, buffer_callback=arrays.append)
    sizes = [array.raw().nbytes for array in arrays]
    # Every executor keeps a broadcast on its disk as it is, and hash tables are mostly zeros.
    shared = spark.sparkContext.broadcast(
        [rest, *(pa.compress(array.raw(), "zstd", asbytes=True) for array in arrays)]
    )

    def load():
        pickled, *packed = shared.value
        unpacked = (
            pa.decompress(data, size, "zstd", asbytes=True)
            for data, size in zip(packed, sizes, strict=True)
        )
        # NumPy puts large arrays of its own on huge pages, where random look-ups are faster.
        return pickle.loads(
            pickled, buffers=[np.frombuffer(data, np.uint8).copy() for data in unpacked]
        )

    return load


def row_key(*columns: str) -> Column:
    """A key of fixed size for a document with these columns. It serves where ``doc_id`` is null or repeats."""
    content = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(F.xxhash64("doc_id").alias("id"), content.alias("content")).alias(
        "row_key"
    )


def drop_rows(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the one-column table ``unwanted``, with their columns as they were."""
    packed = rows.select(F.struct("*").alias("row"), key.alias("key"))
    return join_lookup(
        packed, unwanted.toDF("key").distinct(), ["key"], "left_anti"
    ).select("row.*")
