"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.plans.bounded import collect_if_small
from flockwise.plans.limits import BROADCAST_ROWS, GROUP_ROWS, task_count
from flockwise.plans.storage import is_materialized, materialize

# Only the N most frequent keys are salted. Any other key has less than 1/N of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 100_000
# A collected table is embedded in the query plan, which should stay small.
_MAX_SMALL_LOOKUP_ROWS = 10_000
# Hash buckets are sized so that salting replicates at most about one lookup row per this many joined rows.
_ROWS_PER_REPLICA = 64


class Lookup:
    """A materialized lookup table with few rows per key, whose size determines the join strategy.

    Small tables are broadcast, and large ones use :func:`salted_join`. For rows containing arrays, ``size`` is a SQL
    expression for each row's equivalent row count. An already materialized table is reused as is.

    ``pool_keys`` detects skew per hash bucket instead of per key. Use it when most keys appear in every partition,
    where per-key counting would shuffle nearly one count per row.
    """

    def __init__(
        self,
        df: DataFrame,
        on: Sequence[str],
        size: str = "1",
        *,
        pool_keys: bool = False,
    ) -> None:
        self._rows = df if is_materialized(df) else materialize(df)
        self._on = list(on)
        total_size = self._rows.selectExpr(f"coalesce(sum({size}), 0)").first()[0]
        self.is_empty = not total_size
        self._is_small = total_size <= BROADCAST_ROWS.of(df.sparkSession)
        self._n_pools = (
            total_size * _ROWS_PER_REPLICA // GROUP_ROWS.of(df.sparkSession) + 1
            if pool_keys
            else None
        )

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, which may be heavily skewed, to this lookup. ``how`` is ``inner`` or a left join type."""
        if self._is_small:
            return df.join(F.broadcast(self._rows), self._on, how)
        return salted_join(
            df, self._rows, self._on, how, GROUP_ROWS.of(df.sparkSession), self._n_pools
        )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    size: str = "1",
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup, on, size).attach_to(df, how)


def join_small_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup`, for a lookup that nearly always has few rows, such as one per cluster.

    The lookup is collected once and broadcast without being materialized. If it is too large, it is recomputed.
    """
    spark = df.sparkSession
    collected = collect_if_small(
        lookup, min(_MAX_SMALL_LOOKUP_ROWS, BROADCAST_ROWS.of(spark))
    )
    if collected is None:
        return join_lookup(df, lookup, on, how)
    return df.join(
        F.broadcast(spark.createDataFrame(collected, lookup.schema)), list(on), how
    )


def with_constants(df: DataFrame, constants: DataFrame) -> DataFrame:
    """Add the single row of ``constants`` to ``df`` as literal columns, avoiding a join."""
    (values,) = constants.collect()
    return df.withColumns(
        {
            field.name: F.lit(values[field.name]).cast(field.dataType)
            for field in constants.schema
        }
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    rows_per_salt: int,
    n_buckets: int | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    Each hot key gets about ``rows_per_salt`` rows per salt value, and only hot keys' lookup rows are replicated.
    With ``n_buckets``, keys are hashed into that many buckets, each counted and salted as a single key.
    """
    spark = df.sparkSession
    if how in ("inner", "left_semi"):
        # Spark would infer this filter on the join input only, which would prevent shuffle reuse.
        df = df.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
    # Identify hot keys by their hash, which has a fixed size and also works for null keys.
    key_hash = (
        F.pmod(F.xxhash64(*on), n_buckets) if n_buckets else F.xxhash64(*on)
    ).alias("_key")
    hot_keys = F.broadcast(
        df.groupBy(key_hash)
        .agg(
            F.expr(
                f"int(least(ceil(count(*) / {rows_per_salt}), {4 * task_count(spark)})) AS _parts"
            )
        )
        .where("_parts > 1")
        .orderBy(F.desc("_parts"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .selectExpr("*", salt_sql)
            .drop("_key", "_parts")
        )

    # The salt depends on row content and partition ID, not row order, so it is deterministic across task retries.
    hash_input = (
        "string(struct(*))"
        if any("map<" in dtype or "variant" in dtype for _, dtype in df.dtypes)
        else "*"
    )
    salted_df = add_salt(
        df,
        f"pmod(hash({hash_input}, spark_partition_id()), coalesce(_parts, 1)) AS _salt",
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
