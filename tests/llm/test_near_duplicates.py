from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.components import GroupLinker, connected_components
from flockwise.llm.kernels.minhash import ShingleSetBlock, hamming_distances
from flockwise.llm.kernels.words import split_words
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    documents,
    replace_words,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_texts,
    words,
)
from tests.support.frames import make_df


def collect_components(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_sample_document_groups_match_brute_force(spark):
    expected = brute_force.near_duplicate_groups(load_sample_texts(), 4)
    assert collect_components(jobs.near_duplicates(spark, get_sample_dir())) == expected


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    tokens = words(400, "run")
    texts = [
        " ".join(tokens[:104]),
        " ".join(tokens[:84]),
        " ".join(tokens[200:304]),
        " ".join(tokens[200:283]),
    ]
    texts += [
        " ".join(words(300, "chain")[start : start + 100])
        for start in (64, 0, 32, 8, 56, 16, 40, 24, 48)
    ]
    texts += ["One two", "one\x0bTWO ", "two one", "É", "é", "a\xa0b", "a b"]
    actual = collect_components(llm.near_duplicate_groups(documents(spark, texts)))
    assert actual == brute_force.near_duplicate_groups(dict(enumerate(texts)), 5)
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        *[4] * 9,
        13,
        13,
        15,
        16,
        17,
        18,
        19,
    ]


def test_skewed_buckets_do_not_miss_duplicates(spark, limits):
    limits(group_rows=50, broadcast_rows=50)
    rng = random.Random(1)
    template = prose(150, "template")
    passage = prose(120, "passage")
    texts = [
        replace_words(template, *rng.sample(range(150), rng.randint(1, 6)), mark=i)
        for i in range(150)
    ]
    texts += [f"{passage} {prose(rng.randint(10, 60), seed)}" for seed in range(150)]
    texts += [replace_words(text, 3) for text in texts[-20:]] + [template] * 30
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), 5)
    assert 50 < len({component for _, component in expected.values()}) < 250
    assert (
        collect_components(
            llm.near_duplicate_groups(documents(spark, texts), part_rows=12)
        )
        == expected
    )


def test_templated_document_groups_match_brute_force_without_all_pairs_comparison(
    spark, monkeypatch
):
    # Synthetic form letters with ten fields; near-duplicates share at least six.
    rng = random.Random(3)
    template = words(200, "form")
    tile_row_counts = []
    original_forests = GroupLinker._forests
    form_letters = [
        [rng.choice("wxyz") if i % 20 == 9 else word for i, word in enumerate(template)]
        for _ in range(900)
    ]
    texts = [" ".join(tokens) for tokens in form_letters]

    def forests_spy(linker, tiles_df):
        tile_row_counts.append(
            tiles_df.count() if "text" in linker.payloads.columns else 0
        )
        return original_forests(linker, tiles_df)

    monkeypatch.setattr(GroupLinker, "_forests", forests_spy)
    actual = collect_components(
        llm.near_duplicate_groups(documents(spark, texts), part_rows=30)
    )
    assert actual == brute_force.near_duplicate_groups(dict(enumerate(texts)), 5)
    assert sum(tile_row_counts) < 12 * len(texts)


def test_batched_jaccard_check_matches_python_sets():
    rng = random.Random(2)
    template = words(120, "form")
    form_letters = [
        [rng.choice("xyz") if i % 15 == 0 else word for i, word in enumerate(template)]
        for _ in range(60)
    ]
    texts = [
        "",
        "",
        prose(40, "pair"),
        replace_words(prose(40, "pair"), 0),
        *map(" ".join, form_letters),
    ]
    sets, (left, right) = [
        brute_force.build_shingle_set(text, 5) for text in texts
    ], np.triu_indices(len(texts), 1)
    expected = [
        100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0
        for i, j in zip(left, right)
    ]
    assert 10 < sum(expected) < 500
    assert (
        ShingleSetBlock(*llm.MinHash().shingles(pa.array(texts)))
        .are_similar(left, right, 80)
        .tolist()
        == expected
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted(llm.near_duplicate_groups(docs), "*") == [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        *[(4, 56, 4, True)] * 2,
        (5, 56, 4, False),
        (6, 299_996, 6, True),
        *((None, n_shingles, None, True) for n_shingles in (0, 66, 76)),
    ]
    deduplicated_df = llm.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
        *[(None,)] * 3,
    ]


def test_rows_with_same_id_share_a_component(spark):
    text_a, text_b = prose(90, 1), prose(90, 2)
    rows = [
        (1, text_a),
        (2, replace_words(text_a, 0)),
        (2, text_b),
        (2, None),
        (3, replace_words(text_b, 0)),
    ]
    docs = make_df(spark, [(*row, "en", "web", 0) for row in rows], DOCUMENTS_SCHEMA)
    assert collect_sorted(llm.near_duplicate_groups(docs), "component_id") == [(1,)] * 5


def test_empty_input_returns_no_rows(spark):
    assert llm.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("group_rows", [10, 10_000])
def test_connected_components_on_path_and_star_graphs(spark, limits, group_rows):
    limits(group_rows=group_rows)
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_300)),
        (7_000, 7_000),
    ]
    actual = dict(
        connected_components(
            make_df(spark, edges, "doc_id bigint, other_id bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1_001, 1_300), 5_000], 1_000
    )


@pytest.mark.parametrize(("shift", "share_passing"), [(10, 1.0), (22, 1.0), (90, 0.0)])
def test_odd_sketches_estimate_similarity_without_false_negatives(shift, share_passing):
    minhash = llm.MinHash()
    token_lists = [words(204 + shift, seed) for seed in range(300)]
    texts = pa.array(
        [
            " ".join(window)
            for tokens in token_lists
            for window in (tokens[:204], tokens[shift:])
        ]
    )
    sketches = minhash.odd_sketches(minhash.samples(*minhash.shingles(texts))).T
    distances = hamming_distances(sketches, np.arange(0, 600, 2), np.arange(1, 600, 2))
    estimates = 1 + 512 / (4 * minhash.n_samples) * np.log(1 - 2 * distances / 512)
    assert estimates.mean() == pytest.approx((200 - shift) / (200 + shift), abs=0.015)
    assert (distances <= minhash.most_differing_bits).mean() == share_passing


def test_word_hashes_depend_on_every_byte_of_long_words():
    variants = ["a" * size for size in range(1, 40)] + [
        "a" * pos + "b" + "a" * (99 - pos) for pos in range(100)
    ]
    hashes = split_words(
        pa.array([" ".join(variants), "", "a\0 " + "\n".join(variants).upper()])
    ).hashes()
    assert len(set(hashes)) == len(variants) + 1
    assert (hashes[: len(variants)] == hashes[-len(variants) :]).all()
