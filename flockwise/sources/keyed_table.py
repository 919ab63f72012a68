"""A Parquet table that supports upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.plans.bounded import collect_if_small
from flockwise.plans.limits import BROADCAST_ROWS
from flockwise.plans.storage import hadoop_path, materialize
from flockwise.sources.versions import Version, list_versions, write_version

# Version kinds: a full snapshot, a single delta, or ``since<N>``, the compacted deltas from version N onward.
_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_MAX_PUSHDOWN_KEYS = 256
# Types whose values can be collected to the driver and used as filter literals without loss.
_LOSSLESS_KEY_TYPES = ("tinyint", "smallint", "int", "bigint", "string", "date")

# Use small pages without dictionary encoding, so a filter on a sorted column lets Parquet skip most of a file.
SEEKABLE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "2048",
    "parquet.enable.dictionary": "false",
}


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, sorted by key, and reads return the latest row per key.

    After ``compact_after`` upserts, the next one is compacted with the recent deltas to keep reads fast. Older
    data is only rewritten once the newer deltas reach half its size. Passing the micro-batch ID as
    ``version`` makes a write idempotent: an existing version is not written again.

    ``combine`` overrides the default last-write-wins merge. It must reduce rows to one per key and give the same
    result regardless of any earlier partial reduction. Updates that depend on the stored row then need no lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 16,
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_after = compact_after
        self._combine = combine
        self._schema: StructType | None = None
        self._remembered: list[Version] | None = None

    def for_sole_writer(self) -> KeyedTable:
        """Return a copy that caches the version list to avoid directory listings. Only safe with a single writer."""
        table = copy(self)
        table._remembered = self._current()
        return table

    def latest_version(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max((version.number for version in self._current()), default=None)

    def has_version(self, version: int) -> bool:
        """Return whether this version, or a later one, has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions. They can be deleted once in-flight reads have finished."""
        active = self._current()
        return [
            version.path
            for version in list_versions(self.spark, self.folder)
            if version not in active
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        active = self._current()
        if not active:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self._overlay([self._load(version) for version in active])

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column with the table's row for each key, or null. ``df`` must have unique keys.

        The scan is pruned with :func:`make_key_filter`. Before the first write, ``stored`` has the schema of ``df``.
        """
        df, active = materialize(df), self._current()
        if not active:
            return df.withColumn("stored", F.lit(None).cast(df.schema.toNullable()))
        key_filter = make_key_filter(df, self.keys)
        stored_df = self._overlay(
            [key_filter(self._load(version)) for version in active]
        )
        return df.join(
            stored_df.selectExpr(*self.keys, "struct(*) AS stored"), self.keys, "left"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df``, which must have one row per key. Return whether a version was written."""
        active = self._current()
        if len(active) <= self.compact_after:
            return self._write(df, _CHANGES if active else _WHOLE, version, active)
        sizes = [self._bytes_of(stored) for stored in active]
        start = max(len(active) - 2, 0)
        start = next(
            (i for i in range(start) if sizes[i] <= 2 * sum(sizes[i + 1 :])), start
        )
        kind = f"{_SINCE}{active[start].number}" if start else _WHOLE
        return self._write(
            self._overlay([*map(self._load, active[start:]), df]), kind, version, active
        )

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Replace the table's contents with ``df``. Return whether a version was written."""
        return self._write(df, _WHOLE, version, self._current())

    def _write(
        self, df: DataFrame, kind: str, number: int | None, active: list[Version]
    ) -> bool:
        next_number = active[-1].number + 1 if active else 0
        if number is not None and number < next_number:
            return False
        number = next_number if number is None else number
        new_version = write_version(
            df.sortWithinPartitions(*self.keys),
            self.folder,
            number,
            kind,
            **SEEKABLE_PARQUET_OPTIONS,
        )
        self._schema = df.schema if kind == _WHOLE else self._schema
        if self._remembered is not None:
            self._remembered = _get_active_versions([*active, new_version])
        return True

    def _current(self) -> list[Version]:
        return (
            _get_active_versions(list_versions(self.spark, self.folder))
            if self._remembered is None
            else self._remembered
        )

    def _bytes_of(self, version: Version) -> int:
        fs, path = hadoop_path(self.spark, version.path)
        return fs.getContentSummary(path).getLength()

    def _load(self, version: Version) -> DataFrame:
        self._schema = self._schema or self.spark.read.parquet(version.path).schema
        return self.spark.read.schema(self._schema).parquet(version.path)

    def _overlay(self, version_dfs: list[DataFrame]) -> DataFrame:
        base_df, *deltas = version_dfs
        if not deltas:
            return base_df
        numbered_deltas = (
            df.withColumn("_no", F.lit(i)) for i, df in enumerate(deltas)
        )
        updates_df = reduce(DataFrame.unionByName, numbered_deltas)
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti").select(
            *base_df.columns
        )
        if self._combine:
            changed_df = base_df.join(updates_df, self.keys, "left_semi").unionByName(
                updates_df.drop("_no")
            )
            return unchanged_df.unionByName(self._combine(changed_df))
        if len(deltas) == 1:
            return unchanged_df.unionByName(deltas[0])
        latest_df = updates_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*base_df.columns), "_no").alias("_row")
        )
        return unchanged_df.unionByName(latest_df.select("_row.*"))


def make_key_filter(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps every stored row whose ``keys`` occur in ``df``. It may also keep other rows.

    Low-cardinality keys are pushed down as explicit values, so the scan skips all other pages. Other keys use a
    min/max range. If ``df`` is small enough to broadcast, a semi join drops unmatched rows before any shuffle.
    """
    pushdown_keys = [key for key in keys if dict(df.dtypes)[key] in _LOSSLESS_KEY_TYPES]
    key_stats = (
        F.struct(F.min(key), F.max(key), F.approx_count_distinct(key, 0.1))
        for key in pushdown_keys
    )
    n_rows, *key_stats = df.agg(F.count("*"), *key_stats).first()
    predicates = (
        _build_key_predicate(df, key, *stats)
        for key, stats in zip(pushdown_keys, key_stats, strict=True)
    )
    condition = reduce(Column.__and__, predicates, F.lit(True))
    if n_rows > BROADCAST_ROWS.of(df.sparkSession):
        return lambda stored: stored.where(condition)
    keys_df = F.broadcast(df.select(*keys))
    return (
        lambda stored: stored.where(condition)
        .join(keys_df, list(keys), "left_semi")
        .select(*stored.columns)
    )


def _build_key_predicate(
    df: DataFrame, key: str, low: object, high: object, approx_distinct: int
) -> Column:
    may_fit_limit = approx_distinct <= 2 * _MAX_PUSHDOWN_KEYS
    values = (
        collect_if_small(df.select(key).distinct(), _MAX_PUSHDOWN_KEYS)
        if may_fit_limit and low != high
        else None
    )
    return (
        F.col(key).between(low, high)
        if values is None
        else _balanced_isin(F.col(key), values[key].to_pylist())
    )


def _balanced_isin(key: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities. With a long ``IN`` list, Parquet prunes pages only by its min and max."""
    mid = len(values) // 2
    return (
        _balanced_isin(key, values[:mid]) | _balanced_isin(key, values[mid:])
        if mid
        else key == values[0]
    )


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions not superseded by a later compaction or snapshot, oldest first."""
    active = []
    for version in versions:
        if version.kind != _CHANGES:
            start = (
                0 if version.kind == _WHOLE else int(version.kind.removeprefix(_SINCE))
            )
            active = [earlier for earlier in active if earlier.number < start]
        active.append(version)
    return active
