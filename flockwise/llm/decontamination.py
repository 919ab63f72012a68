"""Detect benchmark contamination in training documents with spaced seeds, tolerating word substitutions.

A mask such as ``111010111`` hashes the words at its 1 positions and skips the rest, so a substitution invalidates
only some seeds. See Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005.

Documents are joined to distinct *passages* rather than items, and a membership table maps passages to items.
This prevents join fan-out from duplicate or templated items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.functions.numeric import exprs
from flockwise.llm.frames import drop_rows, row_key
from flockwise.llm.kernels.arrays import matrix_as_lists, text_slices
from flockwise.llm.kernels.spaced_seeds import FILTER_SHIFTS, SpacedSeeds
from flockwise.plans.joins import Lookup, join_lookup
from flockwise.plans.storage import materialize

_SEED_SCHEMA = (
    "seed bigint, place bigint, mask bigint, width bigint, around array<bigint>"
)

# The Bloom filter of benchmark seeds is capped at 32 MB. Past the cap, more false positives simply reach the join.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
# Maximum number of passages or items joined to a row individually. Larger sets are handled as a group.
_HOT_KEY_THRESHOLD = 8


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, end_word, substitutions)`` for each overlapping document and item.

    ``docs`` has ``(doc_id, text)`` and ``benchmark`` has ``(item_id, text)``. An overlap is a match of
    ``seeds.window`` consecutive words with at most ``seeds.substitutions`` substitutions, ignoring case and
    punctuation. Shorter items must match in full, with fewer substitutions (see :class:`SpacedSeeds`). There are no
    false negatives, and a passage shared by several items is reported for each. The word offsets span all matches in
    the document (end exclusive), and ``substitutions`` comes from the best match.

    Texts without words never match, and long texts are not truncated. Duplicate rows are reported once, null ids are
    preserved, and other columns are ignored. The result is empty if either input is empty.
    """
    matches, passage_items = _find_matches(docs, benchmark, seeds)
    return _aggregate_spans(
        join_lookup(matches, passage_items, ["passage"]), "item_id"
    ).drop("row_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, substitutions)`` per row of ``docs``, including duplicates.

    The last two columns describe the best match from :func:`benchmark_overlaps`, with ties broken by smallest item id.
    ``n_items`` is exact, but is computed without a row per item for documents that match many items.
    """
    row_stats = _items_per_row(*_find_matches(docs, benchmark, seeds))
    return join_lookup(
        docs.select("doc_id", row_key("text")), row_stats, ["row_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`benchmark_overlaps`, preserving all columns."""
    matches, _ = _find_matches(docs, benchmark, seeds)
    return drop_rows(docs, row_key("text"), matches.select("row_key"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the matching (document, ``passage``) pairs and the passage-to-item membership table."""
    benchmark_seeds = materialize(
        _extract_seeds(
            benchmark.select("item_id", "text"), seeds, range(1, seeds.window + 1), None
        )
    )
    widths = [
        width for (width,) in benchmark_seeds.select("width").distinct().collect()
    ] or [seeds.window]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    hits = materialize(
        _extract_seeds(
            docs.select("doc_id", row_key("text"), "text"), seeds, widths, bloom
        )
    )

    benchmark_seeds = benchmark_seeds.selectExpr(
        "*", "xxhash64(seed, around) AS passage"
    )
    hot_seeds = materialize(
        benchmark_seeds.select("seed", "passage")
        .distinct()
        .groupBy("seed")
        .count()
        .where(f"count > {_HOT_KEY_THRESHOLD}")
    )
    if hot_seeds.isEmpty():
        return (
            _aggregate_spans(_verify_hits(hits, benchmark_seeds, seeds), "passage"),
            benchmark_seeds.select("passage", "item_id").distinct(),
        )
    hot_seed_lookup = Lookup(hot_seeds, ["seed"])
    rare_seeds = hot_seed_lookup.attach_to(benchmark_seeds, "left_anti")
    refined_seeds, refined_hits = (
        _refine_seeds(hot_seed_lookup.attach_to(df, "left_semi"), seeds)
        for df in (benchmark_seeds, hits)
    )
    matches = _verify_hits(hits, rare_seeds, seeds)
    hot_matches = join_lookup(
        refined_hits.select(matches.columns),
        refined_seeds.select("passage").distinct(),
        ["passage"],
    )
    passage_items = (
        rare_seeds.select("passage", "item_id")
        .union(refined_seeds.select("passage", "item_id"))
        .distinct()
    )
    return _aggregate_spans(matches.unionByName(hot_matches), "passage"), passage_items


def _verify_hits(
    hits: DataFrame, benchmark_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Verify each hit by comparing its context words with those of the few passages that share its seed."""
    candidates = join_lookup(
        hits,
        benchmark_seeds.selectExpr("seed", "passage", "around AS wanted").distinct(),
        ["seed"],
    )
    mismatch_mask = " + ".join(
        f"if(around[{i}] = wanted[{i}], 0L, {1 << i}L)"
        for i in range(seeds.lead + seeds.window)
    )
    substitutions_expr = "bit_count(shiftright(unequal, i) & (shiftleft(1L, int(width)) - 1)) AS substitutions"
    windows = _windows(
        candidates.selectExpr("*", f"{mismatch_mask} AS unequal"), seeds
    ).where(_is_window_in_bounds("wanted"))
    matches = windows.selectExpr("*", substitutions_expr).where(
        _is_within_tolerance(seeds)
    )
    return matches.select(
        "row_key", "doc_id", "passage", "first_word", "end_word", "substitutions"
    )


def _refine_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Expand each seed to all full-window masks that skip at most as many words as may be substituted.

    One of these masks skips exactly the substituted words, so no match is lost. It hashes all remaining words, so
    equal hashes need no further verification, and rows that only share a prefix do not join.
    """
    skip_combinations = (
        positions
        for n in range(seeds.substitutions + 1)
        for positions in combinations(range(seeds.window), n)
    )
    skip_masks = ", ".join(
        f"{sum(1 << pos for pos in positions)}L" for positions in skip_combinations
    )
    seed_mask = f"shiftleft(mask, {seeds.lead} - i)"
    mask_limit = "shiftleft(1L, int(width))"
    masked_words = ", ".join(
        f"if(kept & {1 << pos} != 0, around[i + {pos}], 0L)"
        for pos in range(seeds.window)
    )
    return (
        _windows(df.drop("passage"), seeds)
        .where(f"{seed_mask} < {mask_limit}")
        .selectExpr("*", f"explode(array({skip_masks})) AS ignored")
        .selectExpr(
            "*",
            "bit_count(ignored) AS substitutions",
            f"{mask_limit} - 1 - ignored AS kept",
        )
        .where(
            f"ignored < {mask_limit} AND ignored & {seed_mask} = 0 AND {_is_within_tolerance(seeds)}"
        )
        .selectExpr("*", f"xxhash64(width, {masked_words}) AS passage")
    )


def _windows(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode to one row per start offset ``i`` in ``around`` whose window lies within the text."""
    starts = df.selectExpr("*", f"explode(sequence(0, {seeds.lead})) AS i").where(
        _is_window_in_bounds("around")
    )
    first_word = f"place - {seeds.lead} + i"
    return starts.selectExpr(
        "*", f"{first_word} AS first_word", f"{first_word} + width AS end_word"
    )


def _is_window_in_bounds(words_col: str) -> str:
    return f"{words_col}[i] != 0 AND {words_col}[i + width - 1] != 0"


def _is_within_tolerance(seeds: SpacedSeeds) -> str:
    return f"substitutions * {seeds.window} <= {seeds.substitutions} * width"


def _aggregate_spans(matches: DataFrame, group_col: str) -> DataFrame:
    span_aggs = (
        "min(first_word) AS first_word",
        "max(end_word) AS end_word",
        "min(substitutions) AS substitutions",
    )
    return matches.groupBy("row_key", "doc_id", group_col).agg(*exprs(*span_aggs))


def _items_per_row(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(row_key, closest, n_items)``: the best match and distinct item count for each matched row.

    Passages that occur in the same set of items share an item group, identified by ``circle``. Large (``wide``)
    groups are counted once per distinct combination of groups, and small (``narrow``) groups item by item.
    """
    members = materialize(members.selectExpr("*", "xxhash64(item_id) AS item"))
    group_aggs = exprs(
        "bit_xor(item) AS circle",
        f"count(*) > {_HOT_KEY_THRESHOLD} AS is_wide",
        "min(struct(item_id)) AS first",
    )
    group_lookup = Lookup(members.groupBy("passage").agg(*group_aggs), ["passage"])
    members = materialize(
        group_lookup.attach_to(members).select("circle", "is_wide", "item").distinct()
    )
    row_aggs = exprs(
        "min(struct(substitutions, first.item_id)) AS closest",
        "sort_array(collect_set(if(is_wide, circle, NULL))) AS wide",
        "collect_set(if(is_wide, NULL, circle)) AS narrow",
    )
    row_stats = materialize(
        group_lookup.attach_to(matches).groupBy("row_key").agg(*row_aggs)
    )

    wide_combinations = (
        row_stats.select("wide")
        .distinct()
        .selectExpr("wide", "explode(wide) AS circle")
    )
    wide_counts = (
        join_lookup(wide_combinations, members, ["circle"])
        .groupBy("wide")
        .agg(F.expr("count(DISTINCT item) AS n_wide"))
    )
    wide_groups_by_item = (
        members.where("is_wide")
        .groupBy("item")
        .agg(F.collect_set("circle").alias("also"))
    )
    narrow_members = members.where("NOT is_wide").join(
        wide_groups_by_item, "item", "left"
    )
    narrow_items = join_lookup(
        row_stats.selectExpr("row_key", "wide", "explode(narrow) AS circle"),
        narrow_members,
        ["circle"],
    )
    narrow_only = narrow_items.where("arrays_overlap(wide, also) IS NOT TRUE").groupBy(
        "row_key"
    )
    row_stats = row_stats.join(
        narrow_only.agg(F.expr("count(DISTINCT item) AS n_narrow")), "row_key", "left"
    )
    n_items = "nvl(n_wide, 0) + nvl(n_narrow, 0) AS n_items"
    return join_lookup(row_stats, wide_counts, ["wide"], "left").selectExpr(
        "row_key", "closest", n_items
    )


def _extract_seeds(
    df: DataFrame, seeds: SpacedSeeds, widths: Sequence[int], bloom: Broadcast | None
) -> DataFrame:
    """Return one row per seed that passes ``bloom``, with its context words to avoid joining back to the text."""
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(_SEED_SCHEMA).fields
    ).toNullable()
    names = schema.names

    def spaced_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[row_slice] for row_slice in text_slices(batch["text"], 1 << 20)
            ):
                hashes, text_indices, *metadata, context = seeds.find(
                    block["text"], widths, bloom and bloom.value
                )
                columns = [hashes.view(np.int64), *metadata, matrix_as_lists(context)]
                yield pa.record_batch(
                    [*block.drop_columns("text").take(text_indices).columns, *columns],
                    names=names,
                )

    return df.mapInArrow(spaced_seeds, schema)


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (benchmark_seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in FILTER_SHIFTS
    )
    bits = benchmark_seeds.selectExpr(f"explode(array({probes})) AS bit")
    nonzero_words = bits.groupBy(F.expr("int(bit DIV 64) AS place")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    nonzero_words = nonzero_words.toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)
