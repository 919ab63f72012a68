"""Near-duplicate detection using banded MinHash LSH, with odd sketches to verify candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.kernels.ragged import to_list_array
from flockwise.llm.components import GroupLinker, PairPredicate, connected_components
from flockwise.llm.frames import annotate, drop_rows, row_key
from flockwise.llm.kernels.arrays import matrix_as_lists, text_blocks
from flockwise.llm.kernels.minhash import (
    MinHash,
    ShingleSetBlock,
    hamming_distances,
    set_fingerprints,
)
from flockwise.plans.joins import join_lookup
from flockwise.plans.storage import materialize, working_data

_SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint array<bigint>, bands array<bigint>, sketch array<bigint>"

# When texts are shuffled, this many shingles add the same partitioning weight as one extra document.
_SHINGLES_PER_ROW = 4_096


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), *, part_rows: int = 1_024
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` ``(doc_id, text)``.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and ``kept`` marks that document.

    Documents with identical shingle sets are deduplicated first. The rest are bucketed by MinHash band and
    compared using 64-byte odd sketches. Text is shuffled only for documents whose sketches match, and every
    edge is then verified against the full shingle sets. A group of more than ``part_rows`` documents is split
    across several tasks, which does not change the result.

    Null, empty or blank text has no shingles and matches nothing. Text is never truncated.
    Rows that share an id are treated as one document in one component. A row with a null id matches nothing, has
    no component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with working_data() as keep:
        signatures = materialize(_compute_signatures(texts, minhash))
        valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        duplicate_edges, distinct_signatures = _deduplicate_shingle_sets(
            valid_signatures
        )
        find_isolated, regroup = (
            partial(fn, texts, minhash)
            for fn in (_find_isolated_docs, _group_by_rare_shingles)
        )
        make_linker = partial(
            GroupLinker, loners=find_isolated, regroup=regroup, part_weight=part_rows
        )

        buckets = distinct_signatures.selectExpr(
            "explode(bands) AS group", "doc_id", "1 AS weight"
        )
        sketch_linker = make_linker(
            distinct_signatures.select("doc_id", "sketch"),
            partial(_make_sketch_predicate, minhash),
        )
        candidates = _find_candidate_groups(
            connected_components(sketch_linker.links(buckets)), distinct_signatures
        )
        set_linker = make_linker(
            materialize(_filter_texts_by_ids(texts, candidates)),
            partial(_make_set_predicate, minhash),
        )
        components = connected_components(
            set_linker.links(candidates).union(duplicate_edges)
        )

        grouped = signatures.join(components, "doc_id", "left")
        columns = (
            "coalesce(component_id, doc_id) AS component_id",
            "component_id IS NULL AS kept",
        )
        return keep(materialize(grouped.selectExpr("doc_id", "n_shingles", *columns)))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = near_duplicate_groups(docs, minhash)
    retained_docs = drop_rows(
        docs, F.col("doc_id").cast("bigint"), groups.where("NOT kept").select("doc_id")
    )
    if groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        return retained_docs
    # Spark keeps only the first row per key in each task before the shuffle, so heavy duplication causes no skew.
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    packed = retained_docs.select(F.struct("*").alias("row"), row_key("text"))
    return packed.withColumn("number", row_number).where("number = 1").select("row.*")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for block in text_blocks(batches):
            shingles, sizes = minhash.shingles(block)
            samples = minhash.samples(shingles, sizes)
            hashes = (
                set_fingerprints(shingles, sizes),
                minhash.band_keys(samples),
                minhash.odd_sketches(samples),
            )
            yield sizes, *map(matrix_as_lists, hashes)

    return annotate(texts, "text", _SIGNATURE_SCHEMA, hash_batches).drop("text")


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the smallest id with the same shingle set, and one signature per set."""
    keyed = signatures.selectExpr(
        "*", "fingerprint[0] AS high", "fingerprint[1] AS low"
    ).drop("fingerprint")
    aggs = [f"first({name}) AS {name}" for name in ("n_shingles", "bands", "sketch")]
    distinct = materialize(
        keyed.groupBy("high", "low").agg(
            *exprs("min(doc_id) AS doc_id", "count(*) AS n", *aggs)
        )
    )
    canonical_ids = distinct.where("n > 1").selectExpr(
        "high", "low", "doc_id AS other_id"
    )
    duplicate_edges = join_lookup(
        keyed.select("high", "low", "doc_id"), canonical_ids, ["high", "low"]
    )
    return duplicate_edges.select("doc_id", "other_id"), distinct.drop(
        "high", "low", "n"
    )


def _find_candidate_groups(components: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return ``(group, doc_id, weight)`` for every document in a sketch-based component, including its root."""
    members = components.selectExpr(
        "component_id AS group", "explode(array(doc_id, component_id)) AS doc_id"
    )
    weight = F.expr(f"1 + sum(n_shingles) DIV {_SHINGLES_PER_ROW} AS weight")
    return materialize(
        members.distinct()
        .join(signatures, "doc_id")
        .groupBy("group", "doc_id")
        .agg(weight)
    )


def _filter_texts_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return join_lookup(texts, ids.select("doc_id"), ["doc_id"], "left_semi").distinct()


def _build_shingle_sets(
    texts: DataFrame, minhash: MinHash, ids: DataFrame
) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for block in text_blocks(batches):
            shingles, sizes = minhash.shingles(block)
            yield sizes, to_list_array(shingles.view(np.int64), sizes)

    sets = annotate(
        _filter_texts_by_ids(texts, ids),
        "text",
        "n bigint, shingles array<bigint>",
        extract_shingles,
    )
    return materialize(
        sets.drop("text").withColumn("set_no", F.monotonically_increasing_id())
    )


def _group_by_rare_shingles(
    texts: DataFrame, minhash: MinHash, ids: DataFrame
) -> DataFrame:
    """Return ``(group, doc_id)`` by prefix filtering on the rarest shingles of each set.

    The prefix length is one more than the number of a set's shingles that a near-duplicate may lack, so two matching
    sets always share a prefix shingle (Bayardo, Ma and Srikant, 2007). Identical groups are deduplicated.
    """
    postings = _build_shingle_sets(texts, minhash, ids).selectExpr(
        "doc_id", "set_no", "n", "explode(shingles) AS shingle"
    )
    rank_sql = "row_number() OVER (PARTITION BY set_no ORDER BY count, shingle) AS rank"
    ranked = join_lookup(
        postings, postings.groupBy("shingle").count(), ["shingle"]
    ).selectExpr("*", rank_sql)
    prefix_filter = f"count > 1 AND 100 * (rank - 1) <= {100 - minhash.percent} * n"
    rare_shingles = materialize(
        ranked.where(prefix_filter).select("shingle", "doc_id").distinct()
    )
    groups = rare_shingles.groupBy("shingle").agg(
        F.expr("bit_xor(xxhash64(doc_id)) AS group")
    )
    return (
        join_lookup(rare_shingles, groups, ["shingle"])
        .select("group", "doc_id")
        .distinct()
    )


def _find_isolated_docs(
    texts: DataFrame, minhash: MinHash, ids: DataFrame
) -> DataFrame:
    """Return the ``ids`` of documents with too many unshared shingles to match any of the others."""
    sets = _build_shingle_sets(texts, minhash, ids)
    by_shingle = sets.selectExpr("doc_id", "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    unshared = (
        by_shingle.agg(*exprs("min(doc_id) AS doc_id", "count(*) AS n"))
        .where("n = 1")
        .groupBy("doc_id")
        .count()
    )
    sizes = sets.groupBy("doc_id").agg(*exprs("sum(n) AS total", "min(n) AS smallest"))
    return (
        unshared.join(sizes, "doc_id")
        .where(f"100 * (total - count) < {minhash.percent} * smallest")
        .select("doc_id")
    )


def _make_sketch_predicate(minhash: MinHash, block: pa.Table) -> PairPredicate:
    words = block["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64)
    sketches = words.reshape(block.num_rows, -1).T.copy()
    max_distance = minhash.most_differing_bits
    return lambda left, right: hamming_distances(sketches, left, right) <= max_distance


def _make_set_predicate(minhash: MinHash, block: pa.Table) -> PairPredicate:
    chunks = [minhash.shingles(texts) for texts in text_blocks(block["text"].chunks)]
    sketches = np.concatenate(
        [minhash.odd_sketches(minhash.samples(*chunk)) for chunk in chunks]
    ).T.copy()
    sets = ShingleSetBlock(*map(np.concatenate, zip(*chunks, strict=True)))
    max_distance = minhash.most_differing_bits

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = hamming_distances(sketches, left, right) <= max_distance
        is_match[is_match] = sets.are_similar(
            left[is_match], right[is_match], minhash.percent
        )
        return is_match

    return are_near_duplicates
