from __future__ import annotations

import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import flockwise as fw
from flockwise import cli
from flockwise.jobs import choosing, clustering
from flockwise.sources.catalog import create_unique_namespace, new_table_name
from flockwise.sources.dataset import SCHEMAS
from flockwise.sources.versions import list_versions
from tests.support import brute_force
from tests.support.frames import (
    make_blobs,
    make_centres,
    make_df,
    collect_labels,
    make_points,
)
from tests.support.odd_tables import START, write_tables
from tests.support.settings import changed_settings

CHANGES_SCHEMA = "change_id bigint, pk_col bigint, is_delete boolean, x_val double, y_val double, changed_at timestamp"


def test_prepare_points_casts_and_drops_incomplete_rows(spark):
    rows = [
        ("a", 1, 1.0),
        ("b", None, 2.0),
        ("c", 3, None),
        ("d", 4, float("nan")),
        ("e", 5, float("-inf")),
    ]
    source = make_df(spark, rows, "`the key` string, whole int, real double")
    assert fw.prepare_points(
        source, "the key", F.col("whole") + 1, "real"
    ).collect() == [("a", 2.0, 1.0)]


@pytest.mark.parametrize(("keys", "k"), [([1, 1], 2), ([1, None], 2), ([1, 2], 0)])
def test_invalid_keys_or_k_raise_without_creating_table(spark, keys, k):
    source = make_df(spark, zip(keys, [1.0, None], strict=True), "id int, v double")
    table = new_table_name(spark, "t")
    with pytest.raises(ValueError, match="null or repeated on 1 row|at least 1"):
        fw.cluster_table(source, "id", "v", "v", k, table)
    assert not spark.catalog.tableExists(table)


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_prepare_points_accepts_unique_keys_and_rejects_duplicates(spark, data_type):
    keys = [*range(-130, 130), -(2**63), 2**63 - 1]
    source = make_df(spark, zip(keys), "v bigint").selectExpr(
        "v", f"CAST(v AS {data_type}) AS id"
    )
    assert fw.prepare_points(source, "id", "v", "v").count() == len(keys)
    with pytest.raises(fw.BadKeyError):
        fw.prepare_points(source.union(source.where("v = -1")), "id", "v", "v")


def test_existing_result_is_scored_without_refitting(spark, caplog):
    namespace = create_unique_namespace(spark, "demo")
    demo = fw.install_demo(spark, namespace)
    table = f"{namespace}.clusters"
    assert fw.cluster_table(demo, "id", "x_val", "y_val", 3, table)
    unreadable = spark.table(demo).withColumn(
        "x_val", F.raise_error("must not be read")
    )
    labelled, score = fw.cluster_and_score(unreadable, "id", "x_val", "y_val", 0, table)
    assert "already exists" in caplog.text
    assert (labelled.count(), *score.first()) == (180, 3, pytest.approx(0.77, abs=0.03))


def test_interrupted_job_writes_no_table_and_resumes_from_checkpoint(spark, tmp_path):
    coords = make_blobs(400, [(0, 0), (9, 0), (4, 8)])[0]
    args = (
        make_points(spark, coords),
        make_centres(spark, [0, 1, 2]),
        new_table_name(spark, "t"),
        str(tmp_path),
    )
    expected = brute_force.run_lloyd(coords, fw.Centres.of(args[1]).coords)

    assert fw.cluster_table_resumably(*args, stop_after=2).steps == 2
    assert not spark.catalog.tableExists(args[2])
    resumed = fw.cluster_table_resumably(*args)
    assert [row.step_no for row in resumed.trace.collect()] == list(
        range(3, len(expected.trace) + 1)
    )
    assert collect_labels(spark.table(args[2])) == (expected.labels + 1).tolist()
    assert fw.cluster_table_resumably(*args).trace.isEmpty()


def test_merge_result_is_independent_of_batch_order(spark, tmp_path):
    early = datetime(2025, 1, 1, tzinfo=UTC)
    late = datetime(2025, 1, 2, tzinfo=UTC)
    older = make_df(
        spark,
        [
            (1, 1, False, 9, 0, early),
            (2, 2, True, 0, 0, late),
            (3, 7, False, 9, 0, early),
        ],
        CHANGES_SCHEMA,
    )
    newer = make_df(
        spark,
        [
            (4, 1, True, 1, 1, late),
            (5, 2, False, 8, 0, late),
            (6, 7, False, 1, 0, late),
        ],
        CHANGES_SCHEMA,
    )
    for name, batches in {
        "in order": [older, newer],
        "reversed": [newer, older],
    }.items():
        stored = fw.StoredClustering.create(
            make_points(spark, [0, 1, 10], [1, 1, 2]), str(tmp_path / name)
        )
        for batch in batches:
            stored.merge(batch)
        expected = [
            (2, 8, 0, 2, "updated"),
            (3, 10, 0, 2, "kept"),
            (7, 1, 0, 1, "inserted"),
        ]
        assert (
            sorted(fw.StoredClustering(spark, str(tmp_path / name)).read().collect())
            == expected
        )


def test_relabelling_preserves_other_columns(spark, tmp_path):
    table = fw.KeyedTable(spark, str(tmp_path), ["pk_col"])
    table.replace(
        make_points(spark, [0, 1, 9, 10], [1, 2, 2, 2]).selectExpr(
            "*", "'kept' AS dist", "7 AS slot"
        )
    )
    fw.relabel_table(table)
    rows = sorted(table.read().select("pk_col", "clust_id", "dist", "slot").collect())
    assert rows == [
        (key, label, "kept", 7) for key, label in enumerate([1, 1, 2, 2], 1)
    ]


def test_keyed_table_compacts_and_ignores_replayed_or_uncommitted_writes(
    spark, tmp_path
):
    table = fw.KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for version in range(5):
        assert table.upsert(
            make_df(
                spark, [(0, version), (version + 1, version)], "key int, value int"
            ),
            version,
        )
    assert not table.upsert(make_df(spark, [(0, -1)], "key int, value int"), 4)
    (tmp_path / "0000000005-changes-unfinished").mkdir()
    assert sorted(table.read().collect()) == [
        (0, 4),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]
    assert [
        version.number
        for version in list_versions(spark, str(tmp_path))
        if version.kind == "whole"
    ] == [0, 3]


def test_compaction_does_not_double_count_combined_rows(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = fw.KeyedTable(
        spark, str(tmp_path), ["key"], compact_after=2, combine=sum_by_key
    )
    for version in (0, 1, 2, 2, 3, 4):
        table.upsert(
            make_df(spark, [(0, 10), (version + 1, 1)], "key int, n bigint"), version
        )
    assert sorted(table.read().collect()) == [
        (0, 50),
        *((key, 1) for key in range(1, 6)),
    ]


def test_small_upserts_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = fw.KeyedTable(
        spark, str(tmp_path), ["key"], compact_after=2
    ).for_sole_writer()
    table.replace(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    for key in range(5):
        table.upsert(make_df(spark, [(key, -1)], "key bigint, value bigint"))
    reader = fw.KeyedTable(spark, str(tmp_path), ["key"])
    assert (reader.read().count(), reader.read().where("value = -1").count()) == (
        20_000,
        5,
    )
    assert [version.kind for version in list_versions(spark, str(tmp_path))].count(
        "whole"
    ) == 1
    assert len(reader.superseded()) == 4


def test_saved_models_are_versioned(spark, tmp_path):
    assert [
        fw.save_model(make_centres(spark, [x]), str(tmp_path)) for x in (0.1, 0.2)
    ] == [1, 2]
    assert [
        fw.load_model(spark, str(tmp_path), version).first().clust_x_val
        for version in (1, None)
    ] == [0.1, 0.2]
    with pytest.raises(FileNotFoundError):
        fw.load_model(spark, str(tmp_path), 3)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    # Synthetic exports; every seventh line of the first file is intentionally malformed.
    lines = [f"{i},1,2," if i % 7 else f"broken {i}" for i in range(2, 400)]
    (tmp_path / "a b+c.csv").write_text(
        "\r\n".join(["id,x_val,y_val,remark", *lines]), encoding="utf-8-sig"
    )
    (tmp_path / "later.csv").write_text("header\n2,5,,again\n")
    namespace = create_unique_namespace(spark, "sheets")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        clusters = fw.cluster_exports(spark, str(tmp_path), 3, namespace)
    points, rejected = (
        sorted(spark.table(f"{namespace}.{name}").collect())
        for name in ("points", "rejected_lines")
    )
    assert rejected == [
        (f"file:{tmp_path}/a b+c.csv", i, f"broken {i}") for i in range(7, 400, 7)
    ]
    assert points == [(2, 5, None)] + [(i, 1, 2) for i in range(3, 400) if i % 7]
    assert sorted(clusters.collect()) == [(*point, 1) for point in points[1:]]


def test_series_have_one_y_per_x_in_plot_order(spark):
    labelled = make_points(
        spark, [(2, 1), (1, 5), (1, 7), (1, 9), (0, 0)], [1, 1, 1, 4, None]
    )
    series = fw.clustered_series(labelled, {1: "Teachers", 2: "Girls"}, default="Boys")
    assert series.collect() == [
        (1, "Teachers", 1, 5, 2),
        (1, "Teachers", 2, 1, 1),
        (4, "Boys", 1, 9, 1),
    ]
    assert fw.unclustered_series(labelled).collect() == [
        ("People", 0, 0, 1),
        ("People", 1, 5, 3),
        ("People", 2, 1, 1),
    ]


def test_snapshot_diff_returns_only_changed_rows(spark):
    before = make_points(spark, [0, 1], [1, 1])
    after = make_points(spark, [0, 1], [1, 2])
    assert sorted(
        fw.snapshot_diff(before, after, ["pk_col", "clust_id"]).collect()
    ) == [(2, 1, "old"), (2, 2, "new")]
    assert fw.snapshot_diff(before, before).isEmpty()


def test_cli_writes_job_result_to_output_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"points": [(1, 0.0, 0.0), (2, None, 1.0)]})
    cli.main(
        ["run", "random_partition", data_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).select("pk_col").collect() == [
        (1,)
    ]


def test_cli_clusters_csv_file_and_scores_result(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("id,a,b\n1,0,0\n2,0,0\n3,9,9\n")
    table = new_table_name(spark, "t")
    source_args = [str(tmp_path / "in.csv"), "--format=csv", "--x=a", "--y=b"]
    with pytest.raises(SystemExit):
        cli.main(["cluster", *source_args, "--pk=a", "--k=2", "--into", table])
    cli.main(["cluster", *source_args, "--pk=id", "--k=2", "--into", table])
    cli.main(["score", table])
    cli.main(["jobs"])
    output = capsys.readouterr()
    assert "refused: the key is null or repeated on 1 row(s)" in output.err
    assert output.out.replace(" ", "").count("|2|1.0|") == 2
    assert "silhouette_score" in output.out


def test_cli_generates_report_from_stored_result(spark, tmp_path):
    fw.save_clusters(make_points(spark, [0, 9], [1, 2]), str(tmp_path / "result"))
    cli.main(
        [
            "report",
            str(tmp_path / "result"),
            "--into",
            str(tmp_path / "report"),
            "--legends",
            "Near",
        ]
    )
    assert collect_labels(
        fw.read_report(spark, str(tmp_path / "report")).points, "legend"
    ) == ["Near", "Other"]


def test_second_process_reuses_result_without_refitting(tmp_path):
    (tmp_path / "in.csv").write_text("id,a,b\n1,0,0\n2,0,0\n3,9,9\n")
    command = [
        sys.executable,
        *"-m flockwise cluster in.csv --format=csv --pk=id --x=a --y=b --into=kept".split(),
    ]
    env = {**os.environ, "PYTHONPATH": str(Path(fw.__file__).parents[1])}
    # k=0 is invalid, so the second run would fail if it tried to refit.
    first, second = (
        subprocess.run(
            [*command, f"--k={k}"],
            cwd=tmp_path,
            env=env,
            capture_output=True,
            text=True,
            timeout=300,
        )
        for k in (2, 0)
    )
    assert "|2|1.0|" in first.stdout.replace(" ", ""), first.stderr
    assert second.stdout == first.stdout, second.stderr
    assert "kept already exists" in second.stderr


def test_cluster_table_writes_to_path_and_cleans_up_checkpoints(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    points = make_points(spark, [0, 0, 9])
    paths_before = set(checkpoint_dir.rglob("*"))
    columns = ("pk_col", "x_val", "y_val")
    assert [
        fw.cluster_table(points, *columns, 2, str(tmp_path / "result"))
        for _ in range(2)
    ] == [True, False]
    assert set(checkpoint_dir.rglob("*")) <= paths_before
    assert fw.score_table(fw.read_result(spark, str(tmp_path / "result"))).first() == (
        2,
        1.0,
    )
    with pytest.raises(ValueError, match="no finished result"):
        fw.cluster_table(points, *columns, 2, str(tmp_path))


def test_cluster_request_with_very_large_k_succeeds(spark, limits):
    limits(broadcast_rows=2)
    rows = [
        (i, "cluster", "t", "pk_col", "x_val", "y_val", None, f"r{i}", k)
        for i, k in enumerate([2**31 - 1, 2])
    ]
    requests = make_df(spark, rows, SCHEMAS["job_requests"])
    sources = {"t": make_points(spark, [0, 0, 5, 90])}
    results = fw.run_cluster_requests(
        requests, sources, create_unique_namespace(spark, "requests")
    )
    assert results.collect() == [(0, "done", 4, 3), (1, "done", 4, 2)]


def test_jobs_write_expected_output_tables(spark, tmp_path):
    x_values = [0.0, 1.0, 50.0, 51.0, 52.0, 53.0, 54.0]
    tables = {
        "points": [(i, x, 0.0) for i, x in enumerate(x_values)],
        "positions": [
            (i, 1, None, x, 0.0, 1, 1, START, START, None)
            for i, x in enumerate(x_values)
        ],
        "sites": [(1, "a", 2), (2, "b", 0), (3, "c", None)],
    }
    data_dir = write_tables(tmp_path, tables)

    def run_job_and_read_table(job, table_name: str):
        existing_namespaces = set(spark.sql("SHOW NAMESPACES").collect())
        result = job(spark, data_dir)
        ((namespace,),) = (
            set(spark.sql("SHOW NAMESPACES").collect()) - existing_namespaces
        )
        return result, spark.table(f"{namespace}.{table_name}")

    output_table_by_job = {
        choosing.choose_k_by_silhouette: "best_k_clusters",
        choosing.kmeans_best_of_restarts: "best_run_clusters",
    }
    for result, stored in (
        run_job_and_read_table(*job_and_table)
        for job_and_table in output_table_by_job.items()
    ):
        sizes = sorted(stored.groupBy("clust_id").count().collect())
        assert sizes == sorted(
            result.where("is_best").select("clust_id", "n").collect()
        )
        assert collect_labels(stored, "x_val") == x_values
    _, skipped_sites = run_job_and_read_table(
        clustering.kmeans_per_site, "sites_with_invalid_k"
    )
    assert sorted(skipped_sites.select("site_id").collect()) == [(2,), (3,)]


def test_cluster_report_uses_custom_legends(spark):
    labelled = make_points(spark, [0, 1], [1, 5])
    for names, expected_legends in (
        (["A", "B"], ["A", "B"]),
        ({5: "E"}, ["Rest", "E"]),
    ):
        report = fw.cluster_report(
            labelled, names, default="Rest", unclustered_name="All"
        )
        assert [row.legend for row in sorted(report.collect())] == [
            *expected_legends,
            "All",
            "All",
        ]
