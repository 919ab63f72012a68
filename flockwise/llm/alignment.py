"""Align the tokens of two tokenizers over a corpus for cross-vocabulary distillation."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.llm.frames import annotate, share
from flockwise.llm.kernels.anchored_windows import TOKEN_ID_BITS, WindowAligner
from flockwise.llm.kernels.arrays import text_blocks
from flockwise.llm.kernels.vocabularies import read_vocabulary
from flockwise.operators.points import column_of
from flockwise.plans.joins import join_lookup
from flockwise.plans.limits import BROADCAST_ROWS
from flockwise.plans.storage import materialize, materialize_parquet, working_data

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, pair_links array<int>"
# A few id pairs account for most links, so a large Parquet dictionary encodes a pair in about two bytes.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(8 << 20)}


def align_tokens(
    docs: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    *,
    memo_windows: int = 32_768,
) -> DataFrame:
    """Tokenize the ``text`` column, prefixed with a space, using vocabularies A and B, and add alignment columns.

    Each file is a byte-level BPE from the ``tokenizers`` library or a SentencePiece model. Special-token strings are
    treated as plain text. Token boundaries common to both sides split a text into *groups*, and two tokens whose byte
    ranges overlap form a *link*. The added columns are:

    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: token, group and link counts.
    - ``groups``: all token ids in order, as in ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``: the distinct linked id pairs, each packed as ``a * 2 ** 21 + b``.
    - ``pair_links``: the number of links for each pair.

    Texts of any length are tokenized whole and then split into windows at shared spaces. Each task caches the
    alignments of its ``memo_windows`` most used windows, which does not affect the result. No shuffle is needed.

    A text that is null, empty or not reproduced exactly by both tokenizers has no tokens. Rows are aligned
    independently, so duplicates are kept and empty input gives empty output. Existing columns are preserved unless
    an output column of the same name replaces them.
    """
    vocabularies = read_vocabulary(a_file), read_vocabulary(b_file)
    if (
        max(len(vocabulary.spellings) for vocabulary in vocabularies)
        > 1 << TOKEN_ID_BITS
    ):
        raise ValueError(f"a vocabulary may have up to {1 << TOKEN_ID_BITS} ids")
    load_vocabularies = share(docs.sparkSession, vocabularies)

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return map(
            WindowAligner(*load_vocabularies(), memo_windows).align,
            text_blocks(batches),
        )

    return annotate(docs, "text", _ALIGNMENT_SCHEMA, align_batches)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build an A-to-B token mapping ``(pair, a_id, b_id, n_docs, is_best)`` from the output of :func:`align_tokens`.

    ``n_docs`` is the number of rows in which the pair is linked, including duplicate rows. ``is_best`` marks
    the highest count for each ``a_id``, ties included.
    """
    counts_df = (
        aligned.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.expr("count(*) AS n_docs"))
    )
    id_exprs = (
        f"int(pair DIV {1 << TOKEN_ID_BITS}) AS a_id",
        f"int(pair % {1 << TOKEN_ID_BITS}) AS b_id",
    )
    # Each window partition has at most one row per id of B, regardless of corpus size.
    is_best_expr = "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best"
    return counts_df.selectExpr("pair", *id_exprs, "n_docs").selectExpr(
        "*", is_best_expr
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with link frequency scores based on :func:`count_pairs` over all rows.

    ``n_best`` counts the links whose pair is marked ``is_best``, and ``count_sum`` sums ``n_docs`` over all links.
    Both are 0 for rows without links. All rows and all other columns are preserved, regardless of row ids.

    The input is evaluated once. The most frequent pairs, up to the broadcast limit, use a broadcast join, so only
    the links of rare pairs are shuffled.
    """
    passthrough_cols = aligned.drop(
        "pairs", "pair_links", "n_best", "count_sum"
    ).columns
    passthrough = F.struct(*map(column_of, passthrough_cols)).alias("given")
    row_id = F.monotonically_increasing_id().alias("row")
    with working_data() as retain:
        staged_df = materialize_parquet(
            aligned.select(row_id, passthrough, "pairs", "pair_links"),
            **_LARGE_DICTIONARY_OPTIONS,
        )
        scores_df = _compute_scores(
            staged_df,
            materialize(count_pairs(staged_df).select("pair", "n_docs", "is_best")),
        )
        score_exprs = exprs(
            "coalesce(n_best, 0) AS n_best", "coalesce(count_sum, 0) AS count_sum"
        )
        return retain(
            materialize(
                staged_df.select("row", "given")
                .join(scores_df, "row", "left")
                .select("given.*", *score_exprs)
            )
        )


def _compute_scores(staged_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    frequent_df = F.broadcast(
        counts_df.orderBy(F.desc("n_docs"), "pair").limit(
            BROADCAST_ROWS.of(staged_df.sparkSession)
        )
    )
    links_df = staged_df.selectExpr(
        "row", "pair_links", "posexplode(pairs) AS (no, pair)"
    )
    agg_exprs = exprs(
        "sum(n) AS n",
        "sum(if(is_best, n, 0)) AS n_best",
        "sum(n * n_docs) AS count_sum",
    )
    # Each input row yields one aggregate for all its frequent pairs, plus one record for each rare pair.
    aggregated_df = materialize(
        links_df.selectExpr("row", "pair", "pair_links[no] AS n")
        .join(frequent_df, "pair", "left")
        .groupBy("row", F.expr("if(n_docs IS NULL, pair, NULL) AS pair"))
        .agg(*agg_exprs)
    )
    rare_scores_df = join_lookup(aggregated_df, counts_df, ["pair"]).selectExpr(
        "row", "if(is_best, n, 0)", "n * n_docs"
    )
    partial_scores_df = (
        aggregated_df.where("pair IS NULL")
        .select("row", "n_best", "count_sum")
        .union(rare_scores_df)
    )
    return partial_scores_df.groupBy("row").agg(
        *exprs("sum(n_best) AS n_best", "sum(count_sum) AS count_sum")
    )
