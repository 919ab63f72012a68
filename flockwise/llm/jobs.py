"""Predefined text jobs for a directory containing the ``documents``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise import llm
from flockwise.llm.secret_scan import KINDS, MODEL_KIND
from flockwise.plans.storage import (
    hadoop_path,
    new_result_path,
    temporary_folder,
    working_data,
)
from flockwise.sources.dataset import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Default Parquet row group size. A row group is the smallest unit that a task can read independently.
_ROW_GROUP_BYTES = 128 << 20


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if its files are too few and too small to use every core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= n_cores:
        return docs
    fs, path = hadoop_path(spark, f"{data_dir}/documents.parquet")
    is_small = fs.getContentSummary(path).getLength() < n_cores * _ROW_GROUP_BYTES
    return docs.repartition(n_cores) if is_small else docs


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, and mark one per group to keep."""
    return llm.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), llm.MinHash(shingle_words=4)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against the baseline for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = llm.judge_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and use it to score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    scores = llm.score_texts(docs, llm.train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    encoded = llm.encode_pieces(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the rule-based findings.

    A rule's span covers its full match, so the span of an assignment includes the variable name.
    """
    model = llm.train_secret_model(llm.starter_findings(spark))
    scanned = llm.scan_secrets(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    match_struct = f"struct(s.match_start AS start, array_position(array{KINDS}, s.kind) AS rank, s.end, s.kind)"
    matched = scanned.withColumn(
        "secrets", F.expr(f"sort_array(transform(secrets, s -> {match_struct}))")
    )

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return matched.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
            if kind != MODEL_KIND
        ),
        f"""sha2({format_spans(f"filter(secrets, s -> s.kind != '{MODEL_KIND}')")}, 256) AS base_sha256""",
        f"{format_spans('secrets')} AS spans",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 512-token context window."""
    counted = llm.count_tokens(
        read_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counted.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 512 AS over_limit", "n_chunks"
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and read every record back through the sidecar index."""
    seekable_dir = new_result_path(spark, "archives")
    with temporary_folder(spark, "archives") as staging_dir, working_data():
        llm.write_archives(read_table(spark, data_dir, "pages"), staging_dir)
        llm.normalise_archives(spark, staging_dir, seekable_dir)
    records = llm.read_records(llm.read_index(spark, seekable_dir), seekable_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "digest_matches",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    return llm.flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, stratified by language, source and length."""
    content = "binary(coalesce(text, ''))"
    metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        f"length({content}) + 16L AS size",
        f"crc32({content}) AS text_crc32",
    )
    assigned = llm.assign_shards(
        metadata, "size", ["lang", "source", F.log2("size")], n_shards=40
    )
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and score the links by frequency."""
    tokenizer_paths = (
        tokenizer_file(name, tokenizer_dir) for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    aligned = llm.align_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), *tokenizer_paths
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups > 0, sha2(groups, 256), '')")
    )
    scored = llm.score_links(hashed.drop("text", "groups"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
