"""Test that streaming results are independent of input order, batch boundaries and restarts."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

import flockwise as fw
from flockwise.jobs import inputs, streaming, streaming_sql
from flockwise.plans.storage import working_data
from flockwise.sources.dataset import SCHEMAS, read_table
from flockwise.sources.versions import list_versions
from flockwise.streaming.keyed_state import track_latest_per_key
from tests.support.checks import assert_same_table
from tests.support.frames import make_centres, make_df
from tests.support.odd_tables import START, make_edge_case_tables, write_tables
from tests.support.settings import changed_settings
from tests.support.sql import run_sql

SIGHTINGS_SCHEMA = (
    "position_id bigint, site_id bigint, x_val double, y_val double, seen_at timestamp"
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("feeds"), make_edge_case_tables(seed=2))


def append_to_feed(df, feed_dir):
    df.write.mode("append").parquet(str(feed_dir))
    return fw.read_feed(df.sparkSession, str(feed_dir), df.schema)


def get_bytes_read(spark) -> int:
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def append_and_collect_changes(df, base_dir, key: str) -> set[tuple]:
    """Append ``df`` to the feed and return the changes to the latest row (highest ``no``) for each key."""
    changes = []
    writer = track_latest_per_key(
        append_to_feed(df, base_dir / "feed"), key, ["no"]
    ).writeStream
    writer = writer.trigger(availableNow=True).foreachBatch(
        lambda batch_df, _: changes.extend(batch_df.collect())
    )
    writer.start(checkpointLocation=str(base_dir / "checkpoint")).awaitTermination()
    assert len(changes) == len(set(changes))
    return set(changes)


def run_with_crash_recovery(job_factory, history_df, base_dir):
    """Process three overlapping, out-of-order batches, simulating a crash between the second's write and commit."""
    batches = [
        history_df.where(
            f"pmod(hash(x_val, loaded_at), 4) IN ({batch_id}, {batch_id + 1})"
        )
        for batch_id in range(3)
    ]
    for batch_id, batch_df in enumerate(batches):
        job = job_factory(str(base_dir / "job"))
        job.catch_up(append_to_feed(batch_df, base_dir / "feed"))
        if batch_id == 1:
            for filename in ("1", ".1.crc"):
                (base_dir / "job" / "checkpoint" / "commits" / filename).unlink()
    return job.read().toArrow()


@pytest.mark.parametrize(
    ("job", "centres", "feed", "sql"),
    [
        (fw.LabelledSightings, "current", "positions", "STREAM_ASSIGN_NEAREST"),
        (fw.HourlyCounts, "current", "positions", "STREAM_CLUSTER_COUNTS"),
        (fw.LatestClusters, "current", "positions", "STREAM_LATEST_CLUSTER"),
        (fw.RunningCentroids, "rough", "point_changes", "STREAM_RUNNING_CENTROIDS"),
        (fw.DriftAlerts, None, "positions", "STREAM_DRIFT_ALERTS"),
        (fw.DailyCentres, "current", "positions", None),
    ],
)
def test_result_is_correct_after_out_of_order_input_and_crash(
    spark, data_dir, tmp_path, job, centres, feed, sql
):
    centres = (
        inputs.read_centre_set(spark, data_dir, centres)
        if centres
        else read_table(spark, data_dir, "site_centres")
    )
    result = run_with_crash_recovery(
        lambda job_dir: job(centres, job_dir),
        read_table(spark, data_dir, feed),
        tmp_path,
    )
    if sql:
        assert_same_table(result, run_sql(data_dir, getattr(streaming_sql, sql)))
    else:
        assert_same_table(result, streaming.stream_kmeans(spark, data_dir).toArrow())


def test_alert_is_retracted_when_late_data_invalidates_it(spark, tmp_path):
    site_centres_df = make_df(spark, [(1, START, 1, 0, 0)], SCHEMAS["site_centres"])
    alerts = fw.DriftAlerts(site_centres_df, str(tmp_path / "job"), min_points=2)
    seen_at = START + timedelta(hours=1)
    alerts.catch_up(
        append_to_feed(
            make_df(
                spark,
                [(1, 1, 20, 0, seen_at), (2, 1, 10, 0, seen_at)],
                SIGHTINGS_SCHEMA,
            ),
            tmp_path / "feed",
        )
    )
    assert alerts.read().collect() == [(1, START.date(), 2, 15.0)]
    alerts.catch_up(
        append_to_feed(
            make_df(spark, [(3, 1, 0, 0, START)], SIGHTINGS_SCHEMA), tmp_path / "feed"
        )
    )
    assert alerts.read().isEmpty()
    stored_df = fw.KeyedTable(
        spark, str(tmp_path / "job" / "alerts"), ["site_id", "seen_day"]
    ).read()
    assert stored_df.select("n", "is_open").collect() == [(3, False)]


def test_invalid_sightings_are_quarantined_and_session_conf_is_unchanged(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    job = fw.LabelledSightings(make_centres(spark, [0]), str(tmp_path / "job"))
    job.catch_up(
        append_to_feed(
            make_df(
                spark, [(1, 1, 3, 4, START), (2, 1, None, 0, START)], SIGHTINGS_SCHEMA
            ),
            tmp_path / "feed",
        )
    )
    assert job.read().select("position_id", "dist").collect() == [(1, 5.0)]
    assert job.set_aside().select("position_id").collect() == [(2,)]
    assert spark.conf.getAll == original_conf


def test_late_duplicate_does_not_rewrite_earlier_days(spark, tmp_path):
    rows = [(i, 1, 8 * i, 0, START + timedelta(days=i)) for i in range(3)]
    job = fw.DailyCentres(make_centres(spark, [0]), str(tmp_path / "job"))
    for batch in (rows[:2], [rows[0], rows[2]]):
        job.catch_up(
            append_to_feed(
                make_df(spark, batch, SIGHTINGS_SCHEMA.replace("seen_at", "loaded_at")),
                tmp_path / "feed",
            )
        )
    latest_version = list_versions(spark, str(tmp_path / "job" / "centres"))[-1]
    assert spark.read.parquet(latest_version.path).select(
        "load_day", "weight"
    ).collect() == [(rows[2][-1].date(), 1.75)]


def test_deleting_extreme_point_leaves_no_rounding_error_in_centroid(spark, tmp_path):
    job = fw.RunningCentroids(make_centres(spark, [0]), str(tmp_path / "job"))
    inserts = [
        (1, 1, False, 1e150, -1e30),
        (2, 2, False, 0.1, 5e-324),
        (3, 3, False, 0.0, 5e-324),
    ]
    for changes in (inserts, [(4, 1, True, None, None)]):
        changes_df = make_df(
            spark,
            [(*change, START, START) for change in changes],
            SCHEMAS["point_changes"],
        )
        job.catch_up(append_to_feed(changes_df, tmp_path / "feed"))
    assert job.read().collect() == [(1, 2, 0.05, 5e-324)]


@pytest.mark.parametrize(
    "job", [fw.LatestClusters, fw.RunningCentroids, fw.DailyCentres, fw.DriftAlerts]
)
def test_single_row_batch_avoids_full_scan_and_cleans_up_rdd_checkpoints(
    spark, tmp_path, job
):
    def make_batch(start: int, end: int):
        key_exprs = [f"id % 400000 AS {name}" for name in ("person_id", "pk_col")] + [
            "id % 1000 AS site_id"
        ]
        time_exprs = [
            f"timestamp_seconds(id DIV 1000 * 86400) AS {name}"
            for name in ("seen_at", "changed_at")
        ]
        key_exprs += ["xxhash64(id) AS position_id", "id AS change_id"]
        constant_exprs = ["false AS is_delete", "timestamp_seconds(0) AS loaded_at"]
        return spark.range(start, end).selectExpr(
            *key_exprs,
            *time_exprs,
            *constant_exprs,
            "sin(id) AS x_val",
            "cos(id) / 2 AS y_val",
        )

    centres_df = make_centres(spark, [0])
    if job is fw.DriftAlerts:
        site_expr = "explode(sequence(0L, 999L)) AS site_id"
        centres_df = centres_df.selectExpr(
            "*", site_expr, "timestamp_seconds(0) AS valid_from"
        )
    streaming_job = job(centres_df, str(tmp_path / "job"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    # Hadoop's bytesRead statistic does not include vectored reads.
    with changed_settings(
        spark, {"parquet.hadoop.vectored.io.enabled": "false"}
    ), working_data():
        query = streaming_job.start(
            append_to_feed(make_batch(0, 400_000), tmp_path / "feed")
        )
        initial_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
        query.processAllAvailable()
        files = (
            file
            for file in (tmp_path / "job").rglob("*")
            if file.suffix in (".parquet", ".sst")
        )
        stored_bytes = sum(file.stat().st_size for file in files)
        bytes_before = get_bytes_read(spark)
        append_to_feed(make_batch(400_007, 400_008).coalesce(1), tmp_path / "feed")
        query.processAllAvailable()
        query.stop()
        assert 0 < get_bytes_read(spark) - bytes_before < stored_bytes / 5
        assert set(checkpoint_dir.glob("*/rdd-*")) <= initial_checkpoints


@pytest.mark.parametrize("job", [fw.LatestClusters, fw.RunningCentroids])
def test_sparse_key_updates_read_similar_bytes_from_10x_larger_store(
    spark, tmp_path, job
):
    def make_batch(n_keys: int, step: int, epoch_seconds: int):
        key_exprs = [
            f"id AS {name}"
            for name in ("person_id", "pk_col", "position_id", "change_id")
        ]
        time_exprs = [
            f"timestamp_seconds({epoch_seconds}) AS {name}"
            for name in ("seen_at", "changed_at")
        ]
        value_exprs = ["sin(id) AS x_val", "cos(id) AS y_val", "false AS is_delete"]
        return spark.range(0, n_keys, step, 1).selectExpr(
            *key_exprs, *time_exprs, *value_exprs
        )

    def measure_bytes_read(n_keys: int) -> int:
        base_dir = tmp_path / str(n_keys)
        query = job(make_centres(spark, [0]), str(base_dir / "job")).start(
            append_to_feed(make_batch(n_keys, 1, 0), base_dir / "feed")
        )
        query.processAllAvailable()
        bytes_before = get_bytes_read(spark)
        append_to_feed(make_batch(n_keys, n_keys // 1_000, 1), base_dir / "feed")
        query.processAllAvailable()
        query.stop()
        (state_operator,) = next(
            progress
            for progress in query.recentProgress
            if progress.batchId == 1 and progress.numInputRows
        ).stateOperators
        assert state_operator.numRowsUpdated == 1_000
        return (
            get_bytes_read(spark)
            - bytes_before
            + state_operator.customMetrics["rocksdbTotalBytesRead"]
        )

    with changed_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        assert measure_bytes_read(400_000) < 1.2 * measure_bytes_read(40_000)


def test_late_and_new_day_lookups_read_similar_bytes_from_10x_longer_history(
    spark, tmp_path
):
    def measure_bytes_read(n_days: int) -> int:
        # Two days fill a page, so the requested days span the same number of pages in both histories.
        key_exprs = (
            "date_from_unix_date(int(id DIV 1024)) AS seen_day",
            "id % 1024 AS site_id",
        )
        history_df = spark.range(0, 1_024 * n_days, 1, 1).selectExpr(
            *key_exprs, "id", "sin(id) AS total"
        )
        table = fw.KeyedTable(
            spark, str(tmp_path / str(n_days)), ["seen_day", "site_id"]
        )
        table.replace(history_df)
        bytes_before = get_bytes_read(spark)
        lookup_df = history_df.where(f"id DIV 1024 IN (0, {n_days - 1})")
        assert (
            table.with_stored(lookup_df).where("stored.total = total").count() == 2_048
        )
        return get_bytes_read(spark) - bytes_before

    with changed_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        # A larger file requires reading more page indexes and checksums, but no additional data pages.
        assert measure_bytes_read(400) < 1.6 * measure_bytes_read(40)


def test_sparse_merge_reads_similar_bytes_from_10x_larger_table(spark, tmp_path):
    def measure_bytes_read(n_keys: int) -> int:
        points_df = spark.range(n_keys).selectExpr(
            "id AS pk_col", "sin(id) AS x_val", "cos(id) AS y_val", "1 AS clust_id"
        )
        clustering = fw.StoredClustering.create(points_df, str(tmp_path / str(n_keys)))
        change_exprs = (
            "pk_col AS change_id",
            "false AS is_delete",
            "timestamp_seconds(1) AS changed_at",
        )
        bytes_before = get_bytes_read(spark)
        clustering.merge(
            points_df.where(f"pk_col % {n_keys // 1_000} = 0").selectExpr(
                "*", *change_exprs
            )
        )
        bytes_read = get_bytes_read(spark) - bytes_before
        assert dict(clustering.read().groupBy("origin").count().collect()) == {
            "updated": 1_000,
            "kept": n_keys - 1_000,
        }
        return bytes_read

    with changed_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        assert measure_bytes_read(400_000) < 1.2 * measure_bytes_read(40_000)


def test_keyed_state_emits_inserted_evicted_and_retained_rows(spark, tmp_path):
    first_batch = [("a", 1), ("a", 3), ("a", 3), ("b", 5), ("c", 7), ("c", 8)]
    second_batch = [("a", 2), ("a", 0), ("b", 5), ("c", 6), ("d", 2**62 + 1)]
    output_batches = []
    for rows in (first_batch, second_batch):
        stream_df = append_to_feed(
            make_df(spark, rows, "name string, no bigint"), tmp_path / "feed"
        )
        writer = track_latest_per_key(
            stream_df, "name", ["no"], keep=2
        ).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: output_batches.append(sorted(batch_df.collect()))
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert output_batches[0] == [(*row, 1) for row in sorted(set(first_batch))]
    assert output_batches[1] == [
        ("a", 1, -1),
        ("a", 2, 1),
        ("a", 3, 0),
        ("d", 2**62 + 1, 1),
    ]


def test_state_function_receives_two_columns_regardless_of_input_width(
    spark, tmp_path, capsys
):
    stream_df = append_to_feed(
        spark.range(9).selectExpr("id", *(f"id AS value_{i}" for i in range(6))),
        tmp_path / "feed",
    )
    track_latest_per_key(stream_df, "id", ["value_0"]).explain()
    (columns,) = re.findall(r"WithState update\((.*?)\)", capsys.readouterr().out)
    assert len(columns.split(",")) == 2


@pytest.mark.parametrize(
    ("kind", "keys"),
    [("string", [None, "", "a"]), ("bigint", [-(2**63), 2**63 - 2, 2**63 - 1])],
)
def test_keyed_state_preserves_edge_case_keys_and_values(spark, tmp_path, kind, keys):
    def process_batch(*rows):
        return append_and_collect_changes(
            make_df(spark, rows, f"key {kind}, no bigint, x double, flag boolean"),
            tmp_path,
            "key",
        )

    initial_rows = [
        (keys[0], 2**62, 5e-324, None),
        (keys[1], 1, None, True),
        (keys[2], -1, float("inf"), False),
    ]
    newer_row = (keys[0], 2**62 + 1, 0.1, True)
    stale_row = (keys[2], -2, 0.0, True)
    assert process_batch(*initial_rows, *initial_rows) == {
        (*row, 1) for row in initial_rows
    }
    assert process_batch() == set()
    assert process_batch(newer_row, stale_row, initial_rows[1]) == {
        (*initial_rows[0], -1),
        (*newer_row, 1),
    }


def test_keyed_state_rejects_null_integer_key(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="converting to int64"):
        append_and_collect_changes(
            make_df(spark, [(None, 1), (2, 1)], "key bigint, no bigint"),
            tmp_path,
            "key",
        )


@pytest.mark.parametrize(
    ("job", "feed"),
    [(fw.LatestClusters, "positions"), (fw.RunningCentroids, "point_changes")],
)
def test_keyed_stream_output_is_empty_without_valid_centres(spark, data_dir, job, feed):
    centres_df = make_centres(spark, [(None, 1)])
    assert fw.backfill(
        lambda job_dir: job(centres_df, job_dir),
        read_table(spark, data_dir, feed),
        "loaded_at",
    ).isEmpty()
