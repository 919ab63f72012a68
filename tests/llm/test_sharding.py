from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flockwise import llm
from flockwise.llm import jobs
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_texts,
)
from tests.support.checks import to_sorted_pandas
from tests.support.frames import make_df


def assert_balanced(plan: pd.DataFrame, n_shards: int) -> None:
    shard_sizes = np.bincount(plan["shard"], plan["size"], n_shards)
    assert len(shard_sizes) == n_shards
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= plan["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in plan.groupby("shard")["slot"]
    )


def test_sample_documents_form_forty_balanced_shards_clustered_by_language(spark):
    plan = to_sorted_pandas(jobs.shards(spark, get_sample_dir()), "doc_id")
    contents = [
        (text or "").encode() for _, text in sorted(load_sample_texts().items())
    ]
    assert plan["size"].tolist() == [len(content) + 16 for content in contents]
    assert plan["text_crc32"].tolist() == [zlib.crc32(content) for content in contents]
    assert_balanced(plan, 40)
    docs = pd.read_parquet(f"{get_sample_dir()}/documents.parquet").merge(plan)
    assert docs.groupby("shard")["lang"].nunique().mean() < 2


def test_shards_match_in_memory_kd_tree_leaves(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 50, 600)
    coords = rng.normal(0, [1, 1_000], (600, 2))
    expected = np.zeros(600, int)
    stack = [(np.arange(600), 0, 6, 0)]
    while stack:
        rows, start_shard, end_shard, byte_offset = stack.pop()
        expected[rows] = start_shard
        if end_shard - start_shard > 1:
            split_axis = np.argmax(
                np.ptp(coords[rows], axis=0) / np.ptp(coords, axis=0)
            )
            rows = rows[np.argsort(coords[rows, split_axis])]
            mid_shard = (start_shard + end_shard + 1) // 2
            is_left = (
                byte_offset + sizes[rows].cumsum() - sizes[rows] / 2
                <= mid_shard * sizes.sum() / 6
            )
            stack.append((rows[is_left], start_shard, mid_shard, byte_offset))
            stack.append(
                (
                    rows[~is_left],
                    mid_shard,
                    end_shard,
                    byte_offset + sizes[rows[is_left]].sum(),
                )
            )
    df = make_df(
        spark, zip(range(600), sizes, *coords.T), "id int, size int, x double, y double"
    )
    plan = llm.assign_shards(
        df, "size", ["x", "y"], target_bytes=int(sizes.sum() / 5.5)
    )
    assert to_sorted_pandas(plan, "id")["shard"].tolist() == expected.tolist()


def test_sharding_with_identical_metadata_is_independent_of_partitioning(spark):
    columns = (
        "if(id < 300, 0, id) AS id",
        "5 AS size",
        "'hot' AS source",
        "double('nan') AS x",
    )
    df = spark.range(900).selectExpr(*columns)
    single_partition_plan, multi_partition_plan = (
        to_sorted_pandas(
            llm.assign_shards(
                df.repartition(n_partitions), "size", ["source", "x"], n_shards=4
            ),
            "shard",
            "slot",
        )
        for n_partitions in (1, 5)
    )
    assert_balanced(single_partition_plan, 4)
    assert single_partition_plan["id"].tolist() == multi_partition_plan["id"].tolist()


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan = llm.assign_shards(
        docs, F.col("n_chars") - 1, ["lang", "n_chars"], n_shards=2
    )
    assert sorted(plan.columns) == sorted(docs.columns)
    assert collect_sorted(plan, "doc_id", "text", "size") == collect_sorted(
        docs, "doc_id", "text", "size"
    )
    assert_balanced(
        to_sorted_pandas(
            plan.selectExpr("shard", "slot", "greatest(n_chars - 1, 0) AS size"), "slot"
        ),
        2,
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, [prose(size, size) for size in range(40)])
    plan = llm.assign_shards(docs.drop("text"), "n_chars", ["n_chars"], n_shards=2)
    llm.write_shards(docs, plan, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "shard", "slot") == collect_sorted(
        plan, "doc_id", "shard", "slot"
    )
    assert pd.read_parquet(tmp_path / "shards" / "shard=1")[
        "slot"
    ].is_monotonic_increasing


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    assert llm.assign_shards(
        documents(spark, []), "n_chars", ["lang"], n_shards=3
    ).isEmpty()
    with pytest.raises(ValueError, match="either"):
        llm.assign_shards(documents(spark, []), "n_chars", ["lang"])


def test_string_dimension_is_range_partitioned_by_cumulative_size(spark):
    rng = np.random.default_rng(1)
    names = sorted({prose(2, seed) for seed in range(200)})
    sizes = rng.integers(1, 50, 200)
    expected = np.ceil((sizes.cumsum() - sizes / 2) / (sizes.sum() / 3)) - 1
    df = make_df(
        spark, list(zip(names, sizes, strict=True))[::-1], "name string, size int"
    )
    assert (
        to_sorted_pandas(llm.assign_shards(df, "size", ["name"], n_shards=3), "name")[
            "shard"
        ].tolist()
        == expected.tolist()
    )
