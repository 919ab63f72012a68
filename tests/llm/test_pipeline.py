from __future__ import annotations

import pytest

import corpus_pipeline
from flockwise import llm
from flockwise.llm import jobs
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    replace_words,
    collect_sorted,
    prose,
)
from tests.support.frames import make_df

BENCHMARK_TEXT = prose(20, "benchmark")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_texts = [prose(80, seed) for seed in range(30)]
    low_quality_texts = [
        "too short",
        prose(80, "junk").replace(" ", "### "),
        prose(10, "again") * 9,
    ]
    duplicates = [clean_texts[0], replace_words(clean_texts[1], 79)]
    contaminated_text = (
        f"{prose(40, 'before')} {replace_words(BENCHMARK_TEXT, 9)} {prose(40, 'after')}"
    )
    # Fake password for testing.
    secret_text = f"{prose(80, 'secret')} password=hunter22 end"
    documents(
        spark,
        [*clean_texts, secret_text, *low_quality_texts, *duplicates, contaminated_text],
    ).write.parquet(f"{folder}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_df = llm.decode_pieces(encoded_df, jobs.tokenizer_file(jobs.PIECE_MODEL))
    expected = [*clean_texts, secret_text.replace("hunter22", "[SECRET]")]
    assert collect_sorted(decoded_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 6),
        ("near_dedup", 8),
        ("decontamination", 10),
        ("secret_scan", 10),
        ("sentencepiece", 10),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, folder)
    assert len(result_df.collect()) == n_rows
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_redacts_secrets_without_n_chars_column(spark, folder):
    # Fake password for testing.
    docs = make_df(spark, [(1, "password=hunter22")], "doc_id bigint, text string")
    assert corpus_pipeline.redact_secrets(spark, docs, folder).collect() == [
        (1, "password=[SECRET]")
    ]
