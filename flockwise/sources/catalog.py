"""Read and write result tables by catalog name, or by path if the name contains a slash. Never overwrites a table."""

from __future__ import annotations

import logging
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from flockwise.plans.storage import hadoop_path, new_result_path
from flockwise.sources.publishing import finish_publishing, publish

log = logging.getLogger(__name__)

_LAST_IDENTIFIER_PATTERN = re.compile(r"(?:^|(?<=\.))(?:\w+|`(?:[^`]|``)+`)$")
_ALREADY_EXISTS_ERRORS = ("TABLE_OR_VIEW_ALREADY_EXISTS", "LOCATION_ALREADY_EXISTS")


def create_unique_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty namespace located in the warehouse and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    location = new_result_path(spark, prefix).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE {_quote_identifier(name)} LOCATION '{location}'")
    return name


def qualify_table_name(namespace: str, name: str) -> str:
    """Return the qualified table name, with each identifier quoted so it cannot be interpreted as SQL."""
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def new_table_name(spark: SparkSession, name: str) -> str:
    """Create a unique namespace and return a qualified table name within it."""
    return qualify_table_name(create_unique_namespace(spark, name), name)


def result_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a complete result exists at this name or path, and log a warning if so.

    Raises:
        ValueError: if the result directory exists but contains no completed write.
    """
    exists = (
        _is_write_complete(spark, table)
        if _is_path(table)
        else _find_or_recover_table(spark, table)
    )
    if exists:
        log.warning("%s already exists and is left as it is", table)
    return exists


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """Read a result by table name or path, including one written by an earlier session."""
    if _is_path(table):
        finish_publishing(spark, table)
        return spark.read.parquet(table)
    _find_or_recover_table(spark, table)
    return spark.table(table)


def save_clusters(labelled_df: DataFrame, table: str) -> bool:
    """Save the rows as a new table and return ``True``, or leave an existing table unchanged and return ``False``.

    The rows are written under a staging name and renamed once complete. A failed save therefore never creates the
    target, and exactly one of two concurrent writers succeeds.
    """
    spark = labelled_df.sparkSession
    if result_exists(spark, table):
        return False
    write = labelled_df.write.mode("append").parquet
    is_saved = (
        publish(spark, table, write)
        if _is_path(table)
        else _stage_and_rename_table(labelled_df, table)
    )
    if not is_saved:
        log.warning(
            "%s was written by another job meanwhile and is left as it is", table
        )
    return is_saved


def save_table(df: DataFrame, table: str) -> DataFrame:
    """Save ``df`` with :func:`save_clusters` and read it back.

    Raises:
        FileExistsError: if the table already exists.
    """
    if not save_clusters(df, table):
        raise FileExistsError(f"{table} already exists")
    return read_result(df.sparkSession, table)


def _stage_and_rename_table(df: DataFrame, table: str) -> bool:
    """Write a uniquely named staging table in the same namespace, then rename it through the catalog."""
    spark = df.sparkSession
    name_match = _LAST_IDENTIFIER_PATTERN.search(table)
    staging_table = f"{table[: name_match.start()]}staged_{uuid.uuid4().hex}"
    try:
        df.write.format("parquet").saveAsTable(staging_table)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:staged) RENAME TO {name_match[0]}",
            {"staged": staging_table},
        )
    except Exception as error:
        _drop_staged(spark, staging_table)
        if (
            isinstance(error, PySparkException)
            and error.getCondition() in _ALREADY_EXISTS_ERRORS
        ):
            return False
        raise
    return True


def _drop_staged(spark: SparkSession, staging_table: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:staged)", {"staged": staging_table})
    # A failed write leaves its directory behind without registering a table.
    if location := _get_table_location(spark, staging_table):
        fs, path = hadoop_path(spark, location)
        fs.delete(path, True)


def _is_path(table: str) -> bool:
    return "/" in table


def _find_or_recover_table(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, re-registering it from its warehouse files if an in-memory catalog lost it."""
    if spark.catalog.tableExists(table):
        return True
    location = _get_table_location(spark, table)
    if location is None or not _is_write_complete(spark, location):
        return False
    spark.catalog.createTable(table, location, "parquet")
    return True


def _is_write_complete(spark: SparkSession, folder: str) -> bool:
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return False
    finish_publishing(spark, folder)
    if not fs.exists(path.suffix("/_SUCCESS")):
        raise ValueError(f"{folder} exists but holds no finished result")
    return True


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's default location in ``spark_catalog``. Other catalogs persist their own table metadata."""
    parts = re.fullmatch(r"(?:`?(\w+)`?\.)?`?(\w+)`?", table)
    if not parts or spark.catalog.currentCatalog() != "spark_catalog":
        return None
    namespace = _quote_identifier(parts[1] or spark.catalog.currentDatabase())
    if not spark.catalog.databaseExists(namespace):
        return None
    return f"{unquote(spark.catalog.getDatabase(namespace).locationUri)}/{parts[2].lower()}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
