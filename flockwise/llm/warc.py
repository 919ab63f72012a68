"""Write WARC archives, convert single-stream gzip files to a seekable format, and read them in parallel.

A single-stream gzip file is not splittable, so one task must read it sequentially. With one gzip member per
record and a sidecar index of offsets, any number of tasks can read the same file. Tasks access files through
Arrow, so directories must be on storage that is shared by all executors and supported by ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.llm.kernels import warc_records
from flockwise.llm.kernels.warc_records import (
    GZIP_FORMAT,
    ArchiveError,
    new_file,
    open_file,
)
from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import join_lookup
from flockwise.plans.limits import task_count
from flockwise.plans.storage import hadoop_path, materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

_LISTING_SCHEMA = "archive string, n_records bigint"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORDS_SCHEMA = (
    f"{_INDEX_SCHEMA}, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "digest_matches boolean, payload binary"
)
# Target size of both a read split (compressed bytes) and an output batch (uncompressed bytes).
_RUN_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` ``(page_id, url, html)`` to a new directory as single-stream gzip archives; return a manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
    record and the others become revisit records. Duplicates are found by grouping digests rather than payloads.
    Each task writes its own partition and rolls over to a new file after ``archive_bytes`` of records.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Null ids sort lowest, and
    rows tied for the largest id are all responses. Each page is one record and is never split or truncated.
    Extra columns are ignored. Empty input produces an empty directory.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = _require_new_folder(pages.sparkSession, folder)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr(
        "*", "unhex(sha1(payload)) AS digest", "length(payload) AS payload_bytes"
    )
    originals = payloads.where(f"payload_bytes >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals = originals.agg(
        *exprs("max(struct(page_id, url)) AS original", "count(*) AS n")
    ).where("n > 1")
    records = join_lookup(payloads, originals.drop("n"), ["digest"], "left")
    records = records.withColumn(
        "original", F.expr("if(original.page_id <=> page_id, NULL, original)")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        file_counter = count()
        for first_page in rows:
            name = f"pages-{TaskContext.get().partitionId():06}-{next(file_counter):03}{ARCHIVE_SUFFIX}"
            with new_file(folder, name) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as archive:
                n_records, n_bytes = 0, 0
                for page in chain([first_page], rows):
                    n_bytes += archive.write(
                        warc_records.build_page_record(page, warc_date)
                    )
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name], "n_records": [n_records]})

    # Sort deterministically so that a retried task writes identical files.
    return materialize(
        records.sortWithinPartitions("page_id", "url", "digest").mapInArrow(
            write, _LISTING_SCHEMA
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, *, level: int = 4
) -> DataFrame:
    """Rewrite each archive in ``source`` to the new directory ``target`` and return ``(archive, n_records)``.

    Each file is decompressed in a single streaming pass. Every record is copied unchanged into its own gzip
    member, and its offset and length are written to a sidecar index. Multi-member input files are also supported.
    A truncated or non-WARC file fails the job with its path in the error. An empty source produces an empty target.
    """
    target = _require_new_folder(spark, target)

    def normalise_archive(path: str) -> dict:
        name, n_records = path.rpartition("/")[2], 0
        # The sidecar index is renamed last, so it never references a missing archive.
        with new_file(target, name + INDEX_SUFFIX) as index, new_file(
            target, name
        ) as dst, open_file(path) as src:
            decompressed = io.BufferedReader(
                gzip.GzipFile(fileobj=src, mode="rb"), 1 << 20
            )
            for headers, offset, length in warc_records.copy_as_gzip_members(
                decompressed, dst, level
            ):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    "record_type": headers.get("warc-type"),
                }
                entry |= {
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
        return {"archive": [name], "n_records": [n_records]}

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                yield pa.record_batch(normalise_archive(path))
            except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ArchiveError(f"{path}: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(source)
    )
    return materialize(
        files.select("path").mapInArrow(normalise_partition, _LISTING_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised directory's sidecar indexes as ``(archive, offset, length, record_type, record_id, url)``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by a :func:`read_index` result. Filter the index first to read a subset.

    Revisit records have a null ``payload`` and report the size and base32 SHA-1 of the original payload. For other
    records these are computed from the bytes read, and ``digest_matches`` checks the digest against the header.
    """
    schema, folder = to_nullable_arrow_schema(_RECORDS_SCHEMA), _qualify_path(
        index.sparkSession, folder
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for name, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            with io.BufferedReader(open_file(f"{folder}/{name}"), 1 << 18) as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), GZIP_FORMAT)
                    buffer.append(entry | _extract_record_fields(record))
                    n_bytes += len(record)
                    if n_bytes >= _RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    entries = index.select(*to_nullable_arrow_schema(_INDEX_SCHEMA).names)
    splits = entries.repartition(
        task_count(index.sparkSession), "archive", F.expr(f"offset DIV {_RUN_BYTES}")
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _extract_record_fields(record: bytes) -> dict:
    warc_header, body = warc_records.split_head(record)
    headers = warc_records.parse_fields(warc_header)
    http_header = b""
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, payload = warc_records.split_head(payload)
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = expected_digest.upper() if algorithm.lower() == "sha1" else None
    ids = {
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
    }
    if headers.get("warc-type") == "revisit":
        size = _parse_int(warc_records.parse_fields(http_header).get("content-length"))
        return ids | {"payload_bytes": size, "payload_digest": expected_digest}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    digest_matches = None if expected_digest is None else expected_digest == digest
    metadata = {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "digest_matches": digest_matches,
    }
    return ids | metadata | {"payload": payload}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _qualify_path(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def _require_new_folder(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(path)
    return _qualify_path(spark, folder)
