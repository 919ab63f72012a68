"""Tests for publishing to storage with non-atomic directory renames, which can be interrupted between files."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest

import flockwise as fw
from flockwise.plans.storage import hadoop_path
from flockwise.sources import publishing
from tests.support.frames import make_points


class SimulatedCrash(BaseException):
    """The end of a job, made up for the test."""


class NonAtomicRenameFileSystem:
    """Local file system that aborts a directory rename after ``n_moved`` files. The success marker is moved first."""

    def __init__(self, fs, n_moved: int, is_fatal: bool) -> None:
        self._files = fs
        self._n_moved = n_moved
        self._is_fatal = is_fatal

    def __getattr__(self, name: str):
        return getattr(self._files, name)

    def rename(self, source, target) -> bool:
        source_path = Path(source.toUri().getPath())
        if source_path.is_file():
            return self._files.rename(source, target)
        suffixes = sorted(
            f"/{file.relative_to(source_path)}"
            for file in source_path.rglob("[!.]*")
            if file.is_file()
        )
        for suffix in suffixes[: self._n_moved]:
            self._files.mkdirs(target.suffix(suffix).getParent())
            self._files.rename(source.suffix(suffix), target.suffix(suffix))
        if self._is_fatal:
            raise SimulatedCrash
        return False


@contextmanager
def interrupted(n_moved: int, is_fatal: bool = True):
    def fake_hadoop_path(spark, path: str):
        fs, resolved_path = hadoop_path(spark, path)
        return NonAtomicRenameFileSystem(fs, n_moved, is_fatal), resolved_path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(publishing, "hadoop_path", fake_hadoop_path)
        yield


def make_four_partition_points(spark, label: int):
    return make_points(spark, range(40), [label] * 40).repartition(4)


def read_stored_labels(spark, table_path: str) -> list[int]:
    """Read the labels directly from Parquet, as an external reader would."""
    return [row.clust_id for row in spark.read.parquet(table_path).collect()]


@pytest.mark.parametrize("n_moved", [1, 3, 5])
def test_retried_save_completes_interrupted_publish(spark, tmp_path, n_moved):
    table_path = str(tmp_path / "a b%")
    with interrupted(n_moved), pytest.raises(SimulatedCrash):
        fw.save_clusters(make_four_partition_points(spark, 1), table_path)
    assert not fw.save_clusters(make_four_partition_points(spark, 2), table_path)
    assert read_stored_labels(spark, table_path) == [1] * 40


def test_read_result_never_returns_partial_output(spark, tmp_path):
    table_path = str(tmp_path / "result")
    with interrupted(2), pytest.raises(SimulatedCrash):
        fw.save_clusters(make_four_partition_points(spark, 1), table_path)
    assert len(read_stored_labels(spark, table_path)) < 40
    assert fw.read_result(spark, table_path).count() == 40


def test_save_recovers_from_non_fatal_rename_failure_and_cleans_up(spark, tmp_path):
    with interrupted(2, is_fatal=False):
        assert fw.save_clusters(
            make_four_partition_points(spark, 1), table_path := str(tmp_path / "result")
        )
    assert read_stored_labels(spark, table_path) == [1] * 40
    assert [entry.name for entry in tmp_path.iterdir()] == ["result"]


def test_rename_failure_before_first_file_leaves_no_output(spark, tmp_path):
    with interrupted(0, is_fatal=False), pytest.raises(
        OSError, match="could not publish"
    ):
        fw.save_clusters(make_four_partition_points(spark, 1), str(tmp_path / "result"))
    assert not any(tmp_path.iterdir())


def test_later_save_ignores_files_orphaned_by_crash_before_rename(spark, tmp_path):
    table_path = str(tmp_path / "result")
    with interrupted(0), pytest.raises(SimulatedCrash):
        fw.save_clusters(make_four_partition_points(spark, 1), table_path)
    assert fw.save_clusters(make_four_partition_points(spark, 2), table_path)
    assert [row.clust_id for row in fw.read_result(spark, table_path).collect()] == [
        2
    ] * 40


def test_recovery_raises_on_truncated_target_file(spark, tmp_path):
    with interrupted(1), pytest.raises(SimulatedCrash):
        fw.save_clusters(
            make_four_partition_points(spark, 1), table_path := str(tmp_path / "result")
        )
    staged_file = next(tmp_path.glob("_staged-*/part-*"))
    # Simulate a truncated copy in the target directory.
    Path(table_path, staged_file.name).write_bytes(staged_file.read_bytes()[:10])
    with pytest.raises(OSError, match="could not complete"):
        fw.read_result(spark, table_path)


def test_listing_directory_recovers_nested_results(spark, tmp_path):
    def write(output_dir: str) -> None:
        for subdir in ("first", "second"):
            make_four_partition_points(spark, 1).write.parquet(f"{output_dir}/{subdir}")

    with interrupted(3), pytest.raises(SimulatedCrash):
        publishing.publish(spark, str(tmp_path / "week"), write)
    assert publishing.published(spark, str(tmp_path)) == ["week"]
    assert read_stored_labels(spark, str(tmp_path / "week" / "*")) == [1] * 80


def test_read_report_recovers_interrupted_publish(spark, tmp_path):
    table_path = str(tmp_path / "clusters")
    report_dir = str(tmp_path / "report")
    fw.save_clusters(make_points(spark, [0, 1, 9], [1, 1, 2]), table_path)
    with interrupted(1), pytest.raises(SimulatedCrash):
        fw.publish_report(spark, table_path, report_dir, {})
    assert [df.count() for df in fw.read_report(spark, report_dir)] == [1, 6, 3]
