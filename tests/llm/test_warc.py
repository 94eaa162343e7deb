"""Tests for WARC round trips and for assembling captures from records in any layout."""

from __future__ import annotations

import gzip
import io
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from firstdue.llm.warc_format import format_record, parse_fields, parse_records
from firstdue.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_records,
    resolve_revisits,
)
from firstdue.llm.warc_writer import write_archives
from firstdue.sources.scratch import materialize
from tests.support.results import sort_rows, collect_sorted_rows

CAPTURE_SCHEMA = (
    "capture_id long, url string, fetched_at timestamp, request string, response string, "
    "payload binary, metadata map<string, string>, digest string, key string, original string"
)
LARGE, SMALL = b"x" * 1000, b"x" * 999
# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\xff\x00"


def make_capture(
    capture_id,
    payload,
    url="http://example.com/é",
    request="GET / HTTP/1.1\nHost: a\n\n",
):
    """Build a synthetic capture row with extra columns to exercise name collisions."""
    return (
        capture_id,
        url,
        None,
        request,
        None,
        payload,
        {"Number": str(capture_id)},
        "a",
        "b",
        "c",
    )


def make_warc_record(record_type, record_id, *concurrent_ids):
    record = format_record({"WARC-Type": record_type, "WARC-Record-ID": record_id}, b"")
    link_headers = "".join(
        f"warc-concurrent-to: {linked_id}\r\n" for linked_id in concurrent_ids
    )
    return record.replace(b"\r\n", b"\r\n" + link_headers.encode(), 1)


def test_round_trip_deduplicates_large_payloads(spark, tmp_path):
    payloads = {
        None: LARGE,
        1: LARGE,
        2: LARGE,
        3: SMALL,
        4: SMALL,
        5: None,
        6: WARC_LIKE_PAYLOAD * 99_999,
    }
    rows = [
        make_capture(capture_id, payload) for capture_id, payload in payloads.items()
    ]
    rows += [
        rows[2],
        make_capture(7, b"", url=None, request=None),
        make_capture(8, b"", url="a\r\nB: c"),
    ]
    output_dir = str(tmp_path / "año 100%")
    archives_df = write_archives(
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(3), output_dir
    )
    records_df = materialize(read_records(spark, output_dir))
    assert (
        sum(row.records for row in archives_df.collect())
        == records_df.count()
        == 3 * len(rows) - 1
    )
    result_df = resolve_revisits(materialize(assemble_captures(records_df))).select(
        metadata_field("metadata", "Number").try_cast("long").alias("number"),
        metadata_field("original.metadata", "Number").alias("original"),
        F.coalesce("original.response", "response").alias("stored"),
        "response",
        "requests",
    )
    rows_by_id = {row.number: row for row in result_df.collect()}
    assert result_df.count() == len(rows_by_id) == 9
    for capture_id, row in rows_by_id.items():
        payload, is_revisit = payloads.get(capture_id) or b"", capture_id in (None, 1)
        assert (row.stored.payload, row.stored.payload_bytes) == (payload, len(payload))
        assert row.stored.payload_sha1 == sha1(payload).hexdigest()
        assert row.response.type == ("revisit" if is_revisit else "response")
        assert row.original == ("2" if is_revisit else None)
        http_heads = [request.http_head for request in row.requests]
        assert http_heads == ([] if capture_id == 7 else ["GET / HTTP/1.1\r\nHost: a"])
    assert rows_by_id[1].response.payload == b""
    urls = [rows_by_id[capture_id].response.url for capture_id in (1, 7, 8)]
    assert urls == ["http://example.com/é", None, "a%0D%0AB: c"]
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(rows, CAPTURE_SCHEMA), output_dir)


def test_links_are_followed_in_either_direction_and_across_files(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request", "missing"),
        make_warc_record("metadata", "a-notes", "a-request"),
        make_warc_record("request", "tied", "c", "b"),
        make_warc_record("request", "orphan", "gone"),
    ]
    gzip_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("resource", "b"),
        make_warc_record("response", "c", "b"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records * 2)))
    captures_df = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    id_columns = [
        f"{field}.record_id" for field in ("response", "requests", "metadata")
    ]
    assert collect_sorted_rows(
        captures_df.select("capture", *id_columns).toDF(*"wxyz")
    ) == sort_rows(
        [
            ("a", "a", ["a-request"], ["a-notes"]),
            ("b", "b", ["tied"], []),
            ("c", "c", [], []),
            ("orphan", None, ["orphan"], []),
        ]
    )


def test_empty_table(spark, tmp_path):
    assert write_archives(
        spark.createDataFrame([], CAPTURE_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert assemble_captures(materialize(read_records(spark, str(tmp_path)))).isEmpty()


@pytest.mark.parametrize(
    "damage", [lambda raw: raw[:-6], lambda raw: raw[:20], bytes.lower]
)
def test_rejects_corrupt_record(damage):
    # The record is corrupted on purpose.
    with pytest.raises(ValueError, match="record"):
        list(
            parse_records(
                io.BytesIO(damage(format_record({"WARC-Type": "resource"}, b"body")))
            )
        )


def test_parses_folded_and_repeated_header_fields():
    assert parse_fields(b"A: one\r\n\ttwo\r\na:x:y\n") == [
        ("a", "one two"),
        ("a", "x:y"),
    ]
