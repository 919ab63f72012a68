"""Tests for the query plan properties that jobs rely on at scale."""

from __future__ import annotations

import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import flockwise as fw
from flockwise.functions.numeric import deterministic_sum
from flockwise.jobs import assigning
from flockwise.plans.joins import join_lookup
from flockwise.plans.ordering import exact_median, with_offset
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import (
    new_scratch_path,
    materialize,
    release,
    new_result_path,
    working_data,
)
from tests.support.frames import make_centres, make_df
from tests.support.odd_tables import make_edge_case_tables, write_tables
from tests.support.settings import changed_settings


def get_query_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def unmerged_partitions(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def many_points(spark):
    return spark.range(1_000).selectExpr(
        "id AS pk_col", "double(id % 37) AS x_val", "double(id % 11) AS y_val"
    )


def test_few_centres_are_assigned_without_python_join_or_shuffle(
    spark, many_points, capsys
):
    plan = get_query_plan(
        fw.assign_nearest(many_points, make_centres(spark, range(9))), capsys
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_many_centres_are_assigned_without_join_or_shuffle(spark, many_points, capsys):
    plan = get_query_plan(
        fw.assign_nearest(many_points, make_centres(spark, range(900))), capsys
    )
    assert not re.search("Exchange|Join", plan)


@pytest.mark.parametrize("k", [12, 16, 24, 40])
def test_codegen_method_size_stays_below_jit_limit(spark, many_points, capsys, k):
    plan = get_query_plan(
        fw.borderline_points(many_points, make_centres(spark, range(k))),
        capsys,
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8_000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tmp_path, capsys):
    plan = get_query_plan(
        assigning.centroids(spark, write_tables(tmp_path, make_edge_case_tables())),
        capsys,
    )
    assert (
        "ReadSchema: struct<position_id:bigint,x_val:double,y_val:double,zone_no:int>"
        in plan
    )
    assert re.search(
        r"PushedFilters:.*LessThanOrEqual\(x_val.*LessThanOrEqual\(zone_no,8\)", plan
    )


def test_large_lookup_is_salted_instead_of_broadcast(
    spark, limits, unmerged_partitions, capsys
):
    df = spark.range(12_000).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")
    lookup = spark.range(6_000).selectExpr("id AS key", "id + 1 AS value")
    broadcast = join_lookup(df, lookup, ["key"], "left")
    limits(broadcast_rows=100, group_rows=100)
    salted = join_lookup(df, lookup, ["key"], "left")

    assert "SortMergeJoin" not in get_query_plan(broadcast, capsys)
    assert "SortMergeJoin" in get_query_plan(salted, capsys)
    assert sorted(salted.collect()) == sorted(broadcast.collect())
    partition_ids = [
        partition_id
        for (partition_id,) in salted.select(F.spark_partition_id()).collect()
    ]
    assert np.bincount(partition_ids).max() < 0.6 * len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_detection_reuses_shuffle(spark, limits, capsys, how):
    limits(broadcast_rows=10, group_rows=10)
    df = (
        spark.range(900)
        .selectExpr("id % 500 AS id", "nullif(id % 7, 3) AS key")
        .distinct()
    )
    joined = join_lookup(df, spark.range(50).toDF("key"), ["key"], how)
    joined.collect()
    assert re.search(r"ReusedExchange \[id#", get_query_plan(joined, capsys, "simple"))


def test_skewed_site_is_detected_and_rebalanced_without_per_site_counts(
    spark, limits, unmerged_partitions, capsys
):
    limits(broadcast_rows=100, group_rows=2_000)
    centre_exprs = (
        "0 AS valid_from",
        "int(id) AS clust_id",
        "3D AS clust_x_val",
        "4D AS clust_y_val",
    )
    point_exprs = (
        "if(id % 4 = 0, id DIV 4 % 2000, 0) AS site",
        "id AS seen_at",
        "0D AS x_val",
        "0D AS y_val",
    )
    points = spark.range(0, 64_000, 1, 8).selectExpr(*point_exprs)
    centres = spark.range(2_000)
    labelled = fw.assign_as_of(
        points, centres.selectExpr("id AS site", *centre_exprs), "site", "seen_at"
    )
    labelled = labelled.selectExpr(
        "clust_id = site AND dist = 5", "spark_partition_id()"
    )
    is_correct, partition_ids = zip(*labelled.collect(), strict=True)
    assert is_correct == (True,) * 64_000
    assert np.bincount(partition_ids).max() < 0.6 * len(partition_ids)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(labelled, capsys)
    )
    *others, largest = sorted(map(float, shuffle_row_counts))
    assert largest == 64_000
    assert max(others) < 4_000


def test_silhouette_shuffles_small_groups_once_and_scores_large_group_in_place(
    spark, limits, capsys
):
    limits(broadcast_rows=100)
    site = "if(id < 900, id DIV 6, -1) AS site"
    coords = ("sin(id) AS x_val", "cos(id) AS y_val")
    scores = fw.silhouette_squared(
        spark.range(9_000).selectExpr(site, "int(id % 2) AS clust_id", *coords), "site"
    )
    assert sorted(row.n for row in scores.collect()) == [6] * 150 + [8_100]
    plan = get_query_plan(scores, capsys)
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))
        == 900
    )
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" not in plan


def test_offsets_accumulate_across_partitions(spark, unmerged_partitions):
    df = (
        spark.range(500)
        .selectExpr("(id * 7) % 500 AS key")
        .selectExpr("key", "key % 3 AS size")
    )
    offsets = [row.offset for row in sorted(with_offset(df, ["key"], "size").collect())]
    assert offsets == [sum(key % 3 for key in range(end)) for end in range(500)]


def test_exact_median_weights_values_by_count(spark, unmerged_partitions):
    value_counts = [
        (1, 1.0, 2),
        (1, 4.0, 1),
        (1, 9.0, 1),
        (2, 5.0, 1),
        (3, 0.0, 1),
        (3, 2.0, 5),
    ]
    df = make_df(spark, value_counts, "g int, v double, n int")
    assert sorted(exact_median(df, "g", "v", "n").collect()) == [
        (1, 2.5),
        (2, 5.0),
        (3, 2.0),
    ]


def test_deterministic_sum_is_correctly_rounded_for_any_partitioning(spark):
    values = np.random.default_rng(0).normal(50, 30, 5_000)
    df = make_df(spark, zip(values), "v double")
    totals = {
        df.repartition(n_partitions).selectExpr(deterministic_sum("v")).first()[0]
        for n_partitions in (1, 3, 8)
    }
    assert totals == {math.fsum(values)}


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before
    assert new_scratch_path(spark, "work").startswith(f"{checkpoint_dir}/work-")
    assert checkpoint_dir not in new_result_path(spark, "result")


def test_intermediate_data_is_released_unless_retained(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    caller_df = spark.range(2).checkpoint()
    before = set(checkpoint_dir.glob("*/rdd-*"))
    with working_data() as retain:
        retained_df = retain(
            materialize(materialize(spark.range(3)).selectExpr("id + 1"))
        )
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - before) == 1
    assert retained_df.count() == 3
    release(retained_df, caller_df)
    assert not set(checkpoint_dir.glob("*/rdd-*")) - before
    assert caller_df.count() == 2


def test_materialized_lookup_is_not_checkpointed_again(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    lookup = materialize(spark.range(3))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    assert join_lookup(spark.range(9), lookup, ["id"]).count() == 3
    assert not set(checkpoint_dir.glob("*/rdd-*")) - before


def test_reuse_shuffle_output_reads_source_once(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "source"))
    distinct = reuse_shuffle_output(
        spark.read.parquet(str(tmp_path / "source")).selectExpr("id % 7").distinct()
    )
    (tmp_path / "source").rename(tmp_path / "elsewhere")
    assert (distinct.count(), len(distinct.collect())) == (7, 7)


def test_reuse_shuffle_output_recomputes_when_shuffle_files_are_lost(spark):
    n_tasks = spark.sparkContext.accumulator(0)

    def count_tasks(batches):
        n_tasks.add(1)
        yield from batches

    df = reuse_shuffle_output(
        spark.range(0, 100, 1, 2)
        .mapInArrow(count_tasks, "id bigint")
        .groupBy(F.expr("id % 7"))
        .count()
    )
    first_result = sorted(df.collect())
    assert (sorted(df.collect()), n_tasks.value) == (first_result, 2)
    df._jdf.logicalPlan().rdd().cleanShuffleDependencies(True)
    assert (sorted(df.collect()), n_tasks.value) == (first_result, 4)
