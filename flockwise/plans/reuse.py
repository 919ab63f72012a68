"""Reuse an intermediate DataFrame across jobs without persisting it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def reuse_shuffle_output(df: DataFrame) -> DataFrame:
    """Run the shuffles upstream of ``df`` once and reuse their output in later jobs.

    Nothing else is written. Lineage is preserved, so data on a lost executor is recomputed; ``df`` must therefore
    be deterministic. This blocks predicate pushdown and column pruning, so apply filters and projections first.

    Spark has no public API for this. It is the library's only use of ``internalCreateDataFrame``, and
    :func:`flockwise.plans.storage.materialize` can replace it at the cost of an extra write.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )
