from __future__ import annotations

import random
from itertools import combinations, groupby, product

import pytest

from flockwise import llm
from flockwise.llm import decontamination, jobs
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_by_key,
    documents,
    replace_words,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_rows,
    load_sample_texts,
    with_conflicting_columns,
    words,
)
from tests.support.frames import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def test_flags_sample_documents_containing_benchmark_items(spark):
    def build_shingles(text: str) -> set[tuple[str, ...]]:
        return brute_force.build_shingle_set(
            "".join(char if char.isalnum() else " " for char in text.lower()), 7
        )

    items = [
        (item["text"], build_shingles(item["text"]))
        for item in load_sample_rows("benchmark")
    ]
    result = collect_by_key(jobs.contamination(spark, get_sample_dir()))
    for doc_id, text in load_sample_texts().items():
        doc_shingles = build_shingles(text)
        n_items = sum(
            1
            for item, item_shingles in items
            if doc_shingles & item_shingles and brute_force.overlap(text, item)
        )
        assert (result[doc_id]["contaminated"], result[doc_id]["n_items"]) == (
            n_items > 0,
            n_items,
        )
    assert any(row["contaminated"] for row in result.values())


def test_matches_any_two_substitutions_but_never_three(spark):
    item = prose(13, "item")
    cases = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    docs = documents(spark, [replace_words(item, *positions) for positions in cases])
    flagged_docs = llm.flag_contaminated(
        docs, make_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted(flagged_docs, "doc_id", "contaminated") == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(cases)
    ]


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = [prose(size, size) for size in (1, 3, 6, 7, 9, 12, 13, 14, 30)]
    texts = []
    for i in range(150):
        leak = replace_words(
            rng.choice(items), *rng.sample(range(30), rng.randint(0, 7))
        )
        leak = rng.choice(
            [leak, leak.upper(), leak.replace(" ", "” — “"), leak.replace(" ", ",\n")]
        )
        texts.append(
            f"{prose(rng.choice([0, 2, 9]), f'a{i}')} {leak} {prose(rng.choice([0, 9]), f'b{i}')}"
        )
    candidates = product(enumerate(texts), enumerate(items))
    pairs = (
        (doc_id, item_id, brute_force.overlap(text, item))
        for (doc_id, text), (item_id, item) in candidates
    )
    expected = [
        (doc_id, item_id, *overlap) for doc_id, item_id, overlap in pairs if overlap
    ]
    assert 40 < len(expected) < 120
    overlaps = llm.benchmark_overlaps(
        documents(spark, texts), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_sorted(overlaps, "*") == expected


def test_short_items_match_within_substitution_limit(spark):
    items = {size: prose(size, size) for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for positions in [(), (0, size - 1), *zip(range(size))]
    ]
    docs = documents(
        spark,
        [
            f"before {replace_words(items[size], *positions)}"
            for size, positions in cases
        ],
    )
    expected = [
        (doc_id, size, len(positions))
        for doc_id, (size, positions) in enumerate(cases)
        if len(positions) <= size // 7
    ]
    columns = ("doc_id", "item_id", "substitutions")
    benchmark = make_df(spark, items.items(), ITEMS_SCHEMA)
    assert collect_sorted(llm.benchmark_overlaps(docs, benchmark), *columns) == expected
    min_length_overlaps = llm.benchmark_overlaps(
        docs, benchmark, llm.SpacedSeeds(least_words=5)
    )
    assert collect_sorted(min_length_overlaps, *columns) == [
        row for row in expected if row[1] >= 5
    ]


def test_counts_all_matching_templated_items(spark):
    short_prefix = prose(8, "short opening")
    long_prefix = prose(11, "long opening")
    items = [
        f"{prefix} {prose(7, (prefix, i))}"
        for prefix in (short_prefix, long_prefix)
        for i in range(12)
    ]
    items += [
        *(f"{prose(6, 'brief')} {prose(3, i)}" for i in range(12)),
        *[prose(20, "copied")] * 3,
    ]
    texts = [
        f"{prefix} {prose(9, i)}"
        for prefix in (short_prefix, long_prefix, prose(6, "brief"))
        for i in range(20, 23)
    ]
    texts += [
        replace_words(item, *positions)
        for item in items[::6]
        for positions in ((), (8,), (2, 9), (9, 10, 11))
    ]
    texts.append(" and ".join(items[10:15]))
    candidates = product(enumerate(texts), enumerate(items))
    pairs = [
        (doc_id, item_id, *span)
        for (doc_id, text), (item_id, item) in candidates
        if (span := brute_force.overlap(text, item))
    ]
    docs = documents(spark, texts)
    benchmark = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    assert collect_sorted(llm.benchmark_overlaps(docs, benchmark), "*") == pairs

    matches_by_doc = {
        doc_id: [(row[4], row[1]) for row in rows]
        for doc_id, rows in groupby(pairs, lambda row: row[0])
    }
    flagged_docs = llm.flag_contaminated(docs, benchmark).where("contaminated")
    expected = [
        (doc_id, len(matches), *min(matches))
        for doc_id, matches in matches_by_doc.items()
    ]
    assert (
        collect_sorted(flagged_docs, "doc_id", "n_items", "substitutions", "item_id")
        == expected
    )
    assert {1, 3, 12, 14} <= {n_items for _, n_items, *_ in expected}


def test_shared_template_does_not_cause_join_fanout(spark):
    def count_match_rows(count: int) -> int:
        items, texts = (
            [f"{prose(11, 'opening')} {side}{i} and so on" for i in range(count)]
            for side in "ab"
        )
        matches, _ = decontamination._find_matches(
            documents(spark, texts),
            make_df(spark, enumerate(items), ITEMS_SCHEMA),
            seeds,
        )
        return matches.count()

    seeds = llm.SpacedSeeds()
    assert 0 < count_match_rows(200) == 4 * count_match_rows(50)


def test_matches_do_not_cross_document_boundaries(spark):
    item = words(14, "item")
    docs = documents(spark, [" ".join(item[:8]), " ".join(item[8:])]).coalesce(1)
    assert llm.benchmark_overlaps(
        docs, make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    long_doc_suffix = " ".join(words(300_000, "very long")[-13:])
    rows = [
        (1, None),
        (2, ""),
        (9, prose(20, "twice")),
        *[(3, prose(20, "twice"))] * 2,
        (None, prose(15, "no id")),
    ]
    items = with_conflicting_columns(
        make_df(spark, [*rows, (4, long_doc_suffix)], ITEMS_SCHEMA).withColumnRenamed(
            "item_id", "id"
        )
    )
    items = items.drop("item_id").withColumnRenamed("id", "item_id")
    flagged_docs = llm.flag_contaminated(docs, items)
    assert flagged_docs.count() == docs.count()
    assert collect_sorted(flagged_docs.where("contaminated"), "doc_id", "item_id") == [
        (4, 3),
        (4, 3),
        (5, 3),
        (6, 4),
        (None, None),
    ]
    clean_docs = llm.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id") == [(1,), (2,), (3,), (None,), (None,)]


def test_empty_tables(spark):
    assert llm.flag_contaminated(
        documents(spark, []), make_df(spark, [(1, prose(20, 0))], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        llm.drop_contaminated(
            documents(spark, [prose(20, 0), None]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="would miss"):
        llm.SpacedSeeds(masks=("1111111", "111010111"))
