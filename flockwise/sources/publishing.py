"""Atomic publishing of output directories.

Data is written to a hidden staging directory next to the target, then renamed. The rename is atomic on HDFS, local
disks and object stores with a hierarchical namespace. Other stores rename file by file and can be interrupted midway,
so an empty *marker* file records the pending rename, and the next job to open the target completes it.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from flockwise.plans.storage import hadoop_path

log = logging.getLogger(__name__)

# Spark and Hadoop treat names with these prefixes as hidden.
_HIDDEN = ("_", ".")
# A marker's name consists of the staging directory name, a hash of the target name and a hash of all file names.
_NOTE = re.compile(r"(?P<staged>_staged-\w+)-(?P<target>\w+)-(?P<content>\w+)")


def publish(spark: SparkSession, target: str, write: Callable[[str], object]) -> bool:
    """Call ``write`` with a new staging directory, then rename that directory to ``target``.

    If ``write`` fails, ``target`` is not created and the call is safe to retry. Returns ``False``, without
    publishing its own data, if ``target`` exists or another job publishes it first.
    """
    files, final = hadoop_path(spark, target)
    if files.exists(final):
        finish_publishing(spark, target)
        return False
    name = f"_staged-{uuid.uuid4().hex}"
    staging_dir = _sibling_path(spark, files.makeQualified(final), name)
    files.mkdirs(staging_dir)
    try:
        write(staging_dir.toString())
        marker = staging_dir.suffix(
            f"-{_digest(final.getName())}-{_digest(*_list_file_sizes(files, staging_dir))}"
        )
        files.createNewFile(marker)
    except BaseException:
        files.delete(staging_dir, True)
        raise
    # If this raises, some files may already have moved, so keep the remaining files and the marker for recovery.
    is_moved = not files.exists(final) and (
        _try_rename(files, staging_dir, final)
        or _move_remaining_files(spark, files, marker, final)
    )
    # If the target was created concurrently, the rename nests the staging directory inside it.
    is_nested = files.exists(nested_dir := final.suffix(f"/{name}"))
    files.delete(marker, False)
    files.delete(nested_dir if is_nested else staging_dir, True)
    if not files.exists(final):
        raise OSError(f"could not publish {target}")
    return is_moved and not is_nested


def published(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names published directly under ``folder``, completing any interrupted renames first."""
    files, path = hadoop_path(spark, folder)
    names = [entry.getPath().getName() for entry in _entries(files, path)]
    pending_digests = {
        match["target"] for match in map(_NOTE.fullmatch, names) if match
    }
    visible_names = sorted(name for name in names if not name.startswith(_HIDDEN))
    for name in visible_names:
        if _digest(name) in pending_digests:
            finish_publishing(spark, f"{folder}/{name}")
    return visible_names


def finish_publishing(spark: SparkSession, target: str) -> None:
    """Finish publishing ``target`` if its writer failed partway through the rename. Nothing is deleted.

    Raises:
        OSError: if the target is incomplete and cannot be recovered.
    """
    files, final = hadoop_path(spark, target)
    if files.exists(final):
        marker_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
            f"_staged-*-{_digest(final.getName())}-*"
        )
        for marker in files.listStatus(
            files.makeQualified(final).getParent(), marker_filter
        ):
            _move_remaining_files(spark, files, marker.getPath(), final)


def _move_remaining_files(spark: SparkSession, files, note, final) -> bool:
    """Move the remaining staged files, but only if the staged and moved file names together match the marker's hash."""
    parts = _NOTE.fullmatch(note.getName())
    staging_dir = _sibling_path(spark, note, parts["staged"])
    # List the staging directory first, so a concurrently moved file is seen twice rather than missed.
    pending = _list_file_sizes(files, staging_dir)
    moved = _list_file_sizes(files, final)
    if not files.exists(final) or _digest(*pending | moved) != parts["content"]:
        return False
    for name, size in pending.items():
        destination = final.suffix(name)
        if name not in moved:
            files.mkdirs(destination.getParent())
            _try_rename(files, staging_dir.suffix(name), destination)
        if (
            not files.exists(destination)
            or files.getFileStatus(destination).getLen() != size
        ):
            raise OSError(
                f"could not complete {destination.toString()} from {staging_dir.toString()}"
            )
    return True


def _try_rename(files, source, target) -> bool:
    try:
        return files.rename(source, target)
    except Py4JJavaError:
        log.warning("renaming %s failed", source.toString(), exc_info=True)
        return False


def _list_file_sizes(files, folder, prefix: str = "") -> dict[str, int]:
    """Recursively list file sizes, keyed by path relative to ``folder``."""
    sizes = {}
    for entry in _entries(files, folder):
        name = f"{prefix}/{entry.getPath().getName()}"
        sizes |= (
            _list_file_sizes(files, entry.getPath(), name)
            if entry.isDirectory()
            else {name: entry.getLen()}
        )
    return sizes


def _entries(files, folder) -> list:
    """List a directory, returning an empty list if it is missing or another job moves it concurrently."""
    try:
        return list(files.listStatus(folder))
    except Py4JJavaError:
        if files.exists(folder):
            raise
        return []


def _sibling_path(spark: SparkSession, path, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), name)


def _digest(*names: str) -> str:
    return hashlib.sha256("\0".join(sorted(names)).encode()).hexdigest()[:32]
