"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_key",
    "group",
    "size",
    "offset",
    "words",
    "kept",
    "component_id",
    "n_tokens",
    "token_ids",
    "secrets",
    "shard",
    "slot",
    "seed",
    "item_id",
    "digest",
    "depth",
    "_key",
    "_salt",
    "_range",
    "odd.name here",
)

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "je",
    "ki",
    "lo",
    "mu",
    "na",
    "pé",
    "ri",
    "so",
    "tu",
    "wa",
)


def get_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def load_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{get_sample_dir()}/{table}.parquet").to_pylist()


def load_sample_texts() -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"other{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark, texts, lang: str = "en", source: str = "web", first_id: int = 0
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map(1, 2) AS a_map"),
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \n\t ", "en", None, 4),
    (4, prose(60, "twice"), "en", "web", 1),
    (4, prose(60, "twice"), "en", "web", 1),
    (5, prose(60, "twice"), None, None, None),
    (None, prose(70, "no id"), "en", "web", 2),
    (None, prose(80, "no id either"), "en", "web", 2),
    (6, prose(300_000, "very long"), "en", "web", 3),
    (None, None, None, None, None),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    Covers nulls in every column; empty, blank and very long texts; a duplicate row; identical text under
    different IDs; and conflicting column names.
    """
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    return sort_nulls_last(map(tuple, df.selectExpr(*columns).collect()))


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
