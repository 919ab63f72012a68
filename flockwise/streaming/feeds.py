"""File-based streaming sources (feeds): directories that continuously receive Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.plans.storage import hadoop_path, new_result_path, temporary_folder
from flockwise.streaming.base import LiveTable


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Read a feed as a stream. ``batch_bytes`` caps the micro-batch size, so a backlog is processed incrementally."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def backfill(
    job_factory: Callable[[str], LiveTable],
    history: DataFrame,
    arrival_col: str,
    num_chunks: int = 2,
) -> DataFrame:
    """Backfill a streaming job's result by replaying historical rows through a feed in ``arrival_col`` order.

    The history is split into ``num_chunks`` equal time ranges. The job stops after each chunk and ``job_factory``
    recreates it on the same folder for the next, like a scheduled job restarting from its checkpoint.
    """
    spark = history.sparkSession
    micros = F.unix_micros(arrival_col)
    folder = new_result_path(spark, "live")
    start, end = (
        value or 0 for value in history.agg(F.min(micros), F.max(micros)).first()
    )
    chunk_expr = F.least(
        F.floor((micros - start) / (end + 1 - start) * num_chunks),
        F.lit(num_chunks - 1),
    )
    with temporary_folder(spark, "backfill") as tmp_dir:
        history.withColumn("delivery", chunk_expr).write.partitionBy(
            "delivery"
        ).parquet(f"{tmp_dir}/waiting")
        fs, feed_path = hadoop_path(spark, f"{tmp_dir}/feed")
        for chunk_id in range(num_chunks):
            staging_path = hadoop_path(spark, f"{tmp_dir}/waiting/delivery={chunk_id}")[
                1
            ]
            if not fs.exists(staging_path):
                history.where("false").write.parquet(staging_path.toString())
            if not (
                fs.mkdirs(feed_path)
                and fs.rename(staging_path, feed_path.suffix(f"/{chunk_id}"))
            ):
                raise OSError(f"could not deliver {staging_path}")
            job = job_factory(folder)
            job.catch_up(read_feed(spark, f"{tmp_dir}/feed/*", history.schema))
    return job.read()
