from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random

import pytest
from pyspark.errors import PythonException

from flockwise import llm
from flockwise.llm import jobs
from tests.llm.corpus import (
    sort_nulls_last,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_rows,
    inject_task_failures,
    with_conflicting_columns,
)
from tests.support.frames import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: folded\r\n over two lines\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(pages, base_dir, **options):
    spark = pages.sparkSession
    archive_dir = f"{base_dir}/whole files"
    seekable_dir = f"file://{base_dir}/seekable"
    written_df = llm.write_archives(pages, archive_dir, **options)
    assert sorted(
        llm.normalise_archives(spark, archive_dir, seekable_dir).collect()
    ) == sorted(written_df.collect())
    return llm.read_records(llm.read_index(spark, seekable_dir), seekable_dir)


def test_sample_pages_round_trip_with_correct_digests(spark):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in load_sample_rows("pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = (
        (
            page_id,
            len(body),
            compute_payload_digest(body),
            *(
                ("response", None)
                if max_id_by_payload[body] == page_id
                else ("revisit", max_id_by_payload[body])
            ),
        )
        for page_id, body in payloads.items()
    )
    assert collect_sorted(
        jobs.web_archives(spark, get_sample_dir()).drop("digest_matches"), "*"
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize("broadcast_rows", [1, 1_000])
def test_handles_edge_case_pages(spark, tmp_path, limits, broadcast_rows):
    limits(broadcast_rows=broadcast_rows)
    # Synthetic payload that mimics WARC record framing.
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    long_text = prose(400_000, 0)
    rows = [
        (1, None, None),
        (2, "", ""),
        (-3, "http://a/\r\nPage-ID: 9", warc_like_text),
        (None, "u", warc_like_text),
        (6, "u", long_text),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows + [(5, "http://a/é", warc_like_text)] * 2, PAGES_SCHEMA)
    )
    records = round_trip(pages.coalesce(2), tmp_path, archive_bytes=900)
    size = len(warc_like_text.encode())
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "string(payload)",
        "digest_matches",
    )
    assert collect_sorted(records, *columns) == [
        (-3, "revisit", 5, size, None, None),
        (1, "revisit", 2, 0, None, None),
        (2, "response", None, 0, "", True),
        *[(5, "response", None, size, warc_like_text, True)] * 2,
        (6, "response", None, len(long_text.encode()), long_text, True),
        (None, "revisit", 5, size, None, None),
    ]
    assert collect_sorted(records.where("page_id = -3"), "payload_digest") == [
        (compute_payload_digest(warc_like_text.encode()),)
    ]
    assert len(list((tmp_path / "whole files").glob("*.warc.gz"))) > 2


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    pages = make_df(
        spark,
        [(page_id, "u", prose(20, page_id % 150)) for page_id in range(200)],
        PAGES_SCHEMA,
    ).coalesce(2)
    records = round_trip(inject_task_failures(pages), tmp_path, archive_bytes=20_000)
    assert collect_sorted(records, "page_id", "refers_to") == [
        (page_id, page_id + 150 if page_id < 50 else None) for page_id in range(200)
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    records = round_trip(pages, tmp_path, min_revisit_bytes=3)
    assert collect_sorted(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_normalising_external_archives_preserves_bytes_with_one_gzip_member_per_record(
    spark, tmp_path
):
    large_payload = random.Random(0).randbytes(3_000_000)
    records = [
        record("warcinfo", b""),
        record("resource", large_payload),
        record("metadata", b"\n"),
    ]
    warc_bytes = b"".join(records)
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(warc_bytes, 1))
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:], 1)
    )
    llm.normalise_archives(spark, str(tmp_path), str(tmp_path / "_new"))
    for name in ("one.warc.gz", "two.warc.gz"):
        data = (tmp_path / "_new" / name).read_bytes()
        index = map(
            json.loads,
            (tmp_path / "_new" / f"{name}.index.jsonl").read_text().splitlines(),
        )
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records
        assert gzip.decompress(data) == warc_bytes


@pytest.mark.parametrize(
    "data",
    # Intentionally corrupt archives.
    [
        gzip.compress(record("resource", b"abcdefgh")[:-9]),
        gzip.compress(record("resource", b""))[:-9],
        b"no gzip",
    ],
    ids=["record cut off", "stream cut off", "no gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, data
):
    (tmp_path / "bad.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="bad.warc.gz"):
        llm.normalise_archives(spark, str(tmp_path), str(tmp_path / "_new"))
    assert not list((tmp_path / "_new").iterdir())


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    assert round_trip(make_df(spark, [], PAGES_SCHEMA), tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        llm.write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
