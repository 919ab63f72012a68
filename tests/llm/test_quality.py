from __future__ import annotations

import random
import re

import numpy as np
import pytest

from flockwise import llm
from flockwise.llm import jobs, quantile_sketch
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_by_key,
    documents,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_rows,
    load_sample_texts,
)
from tests.support.frames import make_df


def assert_text_metrics(actual: dict, texts: dict) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert brute_force.text_measures(text).items() <= actual[doc_id].items(), text


def test_sample_metrics_match_reference_and_filtering_matches_labels(spark):
    actual = collect_by_key(jobs.quality_rules(spark, get_sample_dir()))
    assert_text_metrics(actual, load_sample_texts())
    for label in load_sample_rows("labels"):
        row = actual[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_metrics_match_reference_on_repetitive_and_unusual_texts(spark):
    rng = random.Random(0)
    chars = [
        "a",
        "a",
        "b",
        "A",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
        "#",
        "<",
        "😀",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(60)] + [
        "x " * size for size in (5, 6, 50_000)
    ]
    assert_text_metrics(
        collect_by_key(llm.text_measures(documents(spark, texts))),
        dict(enumerate(texts)),
    )


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_table_texts(count: int) -> list[str]:
        return [prose(60, seed).replace(" ", "| ") for seed in range(count)]

    docs = (
        documents(
            spark,
            [prose(60, seed) for seed in range(500)] + make_table_texts(1),
            source="prose",
        )
        .union(documents(spark, make_table_texts(100), source="tables", first_id=1_000))
        .union(documents(spark, make_table_texts(2), source="tiny", first_id=2_000))
        .union(documents(spark, make_table_texts(1), lang="xx", first_id=3_000))
    )
    rejected_df = llm.judge_quality(docs).where("NOT kept")
    assert collect_sorted(
        rejected_df, "doc_id", "array_contains(failed_rules, 'symbols')"
    ) == [(doc_id, True) for doc_id in (500, 2_000, 2_001, 3_000)]
    thresholds_df = llm.quality_thresholds(
        llm.quality_sketches(llm.text_measures(docs))
    )
    assert collect_sorted(
        thresholds_df.where("rule = 'symbols'"), "source", "basis"
    ) == [
        ("prose", "source"),
        ("tables", "source"),
        ("tiny", "language"),
        ("web", "corpus"),
    ]
    assert llm.filter_by_quality(
        documents(spark, make_table_texts(3), source="prose"), thresholds=thresholds_df
    ).isEmpty()


def test_each_rule_flags_its_defect_and_allows_a_single_repeated_line(spark):
    text = prose(200, "junk")
    text_by_rule = {
        "word_length": text.replace("a ", "a").replace("o ", "o").replace("u ", "u"),
        "symbols": text.replace("a", "#"),
        "capitals": text.upper(),
        "doubled_words": " ".join(f"{word} {word}" for word in text.split()),
        "repeated_lines": text.replace(" ", "\nmenu\n"),
        None: f"menu\n{text}\nmenu",
    }
    result_df = llm.judge_quality(
        documents(
            spark, [*text_by_rule.values(), *(prose(200, seed) for seed in range(40))]
        )
    )
    assert collect_sorted(result_df.where("NOT kept"), "doc_id", "failed_rules") == [
        (doc_id, [rule]) for doc_id, rule in enumerate(text_by_rule) if rule
    ]


def test_quantile_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1_800), np.zeros(200))
    df = make_df(
        spark,
        ((1, i % 3, value) for i, value in enumerate(values)),
        "g int, part int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["g", "part"], "v"), ["g"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.sketch(df, ["g"], "v").collect()
    )
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    expected = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    actual = quantile_sketch.estimate_quantiles(merged_df, ["g"], quantiles).first()
    assert actual[1:] == pytest.approx(
        (2_000, *expected), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted(
        llm.judge_quality(docs).where("NOT kept"), "doc_id", "n_words"
    ) == [(1, 0), (2, 0), (3, 0), (None, 0)]
    filtered_df = llm.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (4, 4, 5, 6, None, None)
    ]


def test_filter_result_is_unchanged_when_rejected_rows_exceed_broadcast_limit(
    spark, limits
):
    limits(broadcast_rows=1, group_rows=1)
    assert collect_sorted(
        llm.filter_by_quality(make_edge_case_documents(spark)), "doc_id"
    ) == [(doc_id,) for doc_id in (4, 4, 5, 6, None, None)]


def test_empty_input_returns_no_rows(spark):
    assert llm.filter_by_quality(documents(spark, [])).isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    llm.text_measures(
        spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("sort_array") == 2


def test_filtering_matches_exact_quartiles_outside_sketch_error_margin(spark):
    rng, rows = random.Random(3), []
    for source, typical_length in (("short words", 4), ("long words", 12)):
        for _ in range(120):
            length, n_words = rng.choice(
                [typical_length] * 8 + [rng.randint(2, 18)]
            ), rng.choice([12, 80])
            sizes = [length + rng.randint(0, 2) for _ in range(n_words)]
            rows.append(
                (
                    len(rows),
                    " ".join(
                        "".join(rng.choices("abcdefgh", k=size)) for size in sizes
                    ),
                    "en",
                    source,
                )
            )
    rule = llm.Rule("word_length", "word_chars / n_words", 0.6, two_sided=True)
    docs = make_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    keep_mask = np.array(
        [
            is_kept
            for _, is_kept in collect_sorted(
                llm.judge_quality(docs, [rule]), "doc_id", "kept"
            )
        ]
    )

    word_lengths = [list(map(len, text.split())) for _, text, *_ in rows]
    mean_lengths, n_words = (
        np.reshape(list(map(agg_fn, word_lengths)), (2, -1))
        for agg_fn in (np.mean, len)
    )
    q1, q3 = np.quantile(
        mean_lengths, [0.25, 0.75], axis=1, method="inverted_cdf", keepdims=True
    )
    margin = 4 * np.maximum(q3 - q1, 0.6) * np.sqrt(np.maximum(1, 50 / n_words))
    excess = (np.maximum(mean_lengths - q3, q1 - mean_lengths) - margin).ravel()
    assert (excess > 0.1).sum() > 10
    assert keep_mask[excess < -0.1].all() and not keep_mask[excess > 0.1].any()
