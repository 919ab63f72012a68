"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise import llm
from flockwise.llm.jobs import PIECE_MODEL, read_documents, tokenizer_file
from flockwise.plans.storage import new_result_path, working_data
from flockwise.sources.dataset import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or outliers for their language and source.

    Null and empty texts are dropped. A metric equal to its threshold passes, and duplicate rows are either all
    kept or all dropped.
    """
    return llm.filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows collapse to one. Texts with no words and rows with a null id never count as duplicates.
    """
    return llm.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing a ``benchmark`` passage, including duplicates. Null and empty texts are kept."""
    return llm.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, preserving all rows and null values.

    If ``n_chars`` is present, it is adjusted by the change in text length.
    """
    model = llm.train_secret_model(llm.starter_findings(spark))
    text_length = F.expr("coalesce(length(text), 0)")
    if "n_chars" not in docs.columns:
        return llm.redact_secrets(docs, model)
    redacted_df = llm.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), model
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding or overwriting ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    return llm.encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` (by default, a new warehouse directory) and
    read back as the next stage's input.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_result_path(spark, "corpus")
    for name, stage in STAGES:
        with working_data():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
