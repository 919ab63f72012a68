"""Process batches of clustering and scoring requests whose table and column names are resolved at run time.

Requested names are only matched against existing names; they are never interpolated into a query.
Names are ASCII case-insensitive and are not trimmed. A rejected request gets a status, and processing continues.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from flockwise.functions.draws import DEFAULT_SEED
from flockwise.operators.fitting.kmeans import cluster_labels
from flockwise.operators.points import (
    BadKeyError,
    column_of,
    prepare_points,
    validate_primary_key,
)
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.storage import working_data
from flockwise.sources.catalog import result_exists, save_table, qualify_table_name
from flockwise.workflows.clustering import score_table

DONE = "done"
EXISTS = "exists"
INVALID = "invalid"
BAD_KEY = "bad_key"

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]{1,100}")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_cluster_requests(
    requests: DataFrame,
    sources: Mapping[str, DataFrame],
    namespace: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Process clustering requests in ``request_id`` order, writing one table to ``namespace`` per successful request.

    A request has ``tbl_name``, ``pk_col``, ``x_val_col``, ``y_val_col``, ``new_tbl_name`` and ``k``. Returns its
    ``status``: ``exists`` if the output name is already in use, else ``invalid``, ``bad_key`` or ``done``.
    A successful request also reports ``n_points`` and ``n_clusters``.
    """
    spark = requests.sparkSession
    sources_by_name = _index_sources(sources)

    def process_request(request: Row) -> dict:
        name = _normalize_name(request.new_tbl_name)
        is_valid_name = _TABLE_NAME_PATTERN.fullmatch(name) is not None
        if name in sources_by_name or (
            is_valid_name and result_exists(spark, qualify_table_name(namespace, name))
        ):
            return {"status": EXISTS}
        source = sources_by_name.get(_normalize_name(request.tbl_name))
        columns = source and source.point_columns(request)
        if not (columns and is_valid_name and request.k is not None and request.k >= 1):
            return {"status": INVALID}
        if not source.is_key(columns[0]):
            return {"status": BAD_KEY}
        with working_data():
            labelled_df = cluster_labels(
                prepare_points(source.rows, *columns, check_key=False), request.k, seed
            )
            saved_df = save_table(labelled_df, qualify_table_name(namespace, name))
        n_points, n_clusters = saved_df.selectExpr(
            "count(*)", "count(DISTINCT clust_id)"
        ).first()
        return {"status": DONE, "n_points": n_points, "n_clusters": n_clusters}

    results = (
        {"request_id": request.request_id, **process_request(request)}
        for request in _iter_requests(requests)
    )
    return create_small_dataframe(
        spark,
        results,
        "request_id bigint, status string, n_points bigint, n_clusters bigint",
    )


def run_score_requests(
    requests: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Process scoring requests, each with ``tbl_name``, ``pk_col``, ``clust_col``, ``x_val_col`` and ``y_val_col``.

    Returns each request's ``status`` (``invalid``, ``bad_key`` or ``done``) and, on success, ``k`` and ``silhouette``.
    """
    sources_by_name = _index_sources(sources)

    def process_request(request: Row) -> dict:
        source = sources_by_name.get(_normalize_name(request.tbl_name))
        columns = source and source.point_columns(request)
        label = source and source.column(request.clust_col)
        if not (columns and label):
            return {"status": INVALID}
        pk, x, y = columns
        if not source.is_key(pk):
            return {"status": BAD_KEY}
        cluster = (
            label
            if isinstance(source.rows.schema[label].dataType, AtomicType)
            else F.to_json(column_of(label))
        )
        with working_data():
            return {
                "status": DONE,
                **score_table(source.rows, pk, cluster, x, y).first().asDict(),
            }

    results = (
        {"request_id": request.request_id, **process_request(request)}
        for request in _iter_requests(requests)
    )
    return create_small_dataframe(
        requests.sparkSession,
        results,
        "request_id bigint, status string, k bigint, silhouette double",
    )


@dataclass
class _SourceTable:
    """A source table that requests can reference. Primary key validation is cached per column."""

    rows: DataFrame
    checked_keys: dict[str, bool] = field(default_factory=dict)

    def column(self, name: str | None) -> str | None:
        return next(
            (
                column
                for column in self.rows.columns
                if _normalize_name(column) == _normalize_name(name)
            ),
            None,
        )

    def point_columns(self, request: Row) -> tuple[str, str, str] | None:
        """Return the requested key and coordinate columns, or None if any is missing or a coordinate is not numeric."""
        pk, x, y = (
            self.column(name)
            for name in (request.pk_col, request.x_val_col, request.y_val_col)
        )
        are_numeric = all(
            name and isinstance(self.rows.schema[name].dataType, NumericType)
            for name in (x, y)
        )
        return (pk, x, y) if pk and are_numeric else None

    def is_key(self, column: str) -> bool:
        if column not in self.checked_keys:
            try:
                validate_primary_key(self.rows, column)
                self.checked_keys[column] = True
            except BadKeyError:
                self.checked_keys[column] = False
        return self.checked_keys[column]


def _index_sources(sources: Mapping[str, DataFrame]) -> dict[str, _SourceTable]:
    return {_normalize_name(name): _SourceTable(df) for name, df in sources.items()}


def _iter_requests(requests: DataFrame) -> Iterator[Row]:
    """Iterate over requests on the driver, one partition at a time, because each request launches its own Spark jobs."""
    return requests.orderBy("request_id").toLocalIterator()


def _normalize_name(name: str | None) -> str:
    return (name or "").translate(_ASCII_LOWER)
