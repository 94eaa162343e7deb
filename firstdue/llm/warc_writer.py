"""Write web captures as WARC archives with payload deduplication."""

from __future__ import annotations

import time
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.llm.frames import broadcast_or_salted_join
from firstdue.llm.runtime import create_output_dir, resolve_file_system, working_space
from firstdue.llm.warc_format import format_fields, format_record
from firstdue.llm.words import text_chunk_ranges
from firstdue.sources import files
from firstdue.sources.scratch import materialize

# The standard WARC profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    captures: DataFrame, path: str, min_revisit_bytes: int = 1000, level: int = 4
) -> DataFrame:
    """Write one `.warc.gz` per partition to a new directory and return `records` counts per `file`.

    A capture has a `capture_id`, `url`, `fetched_at`, the HTTP heads `request` and `response`, a
    binary `payload` and a `metadata` map. It is written as a response record, plus request and
    metadata records linked by `WARC-Concurrent-To`. Each record is a separate gzip member.

    Payloads of at least `min_revisit_bytes` are deduplicated: the capture with the largest id keeps
    its response, and the others get a revisit record that refers to it.

    Null payloads default to empty, null responses to a bare 200, and null timestamps to the epoch.
    A null request or metadata omits that record, a null URL omits that header, and null ids sort
    first. Record ids are derived from the content and also break ties between equal capture ids,
    so duplicate rows are written with the same record ids and deduplicated on assembly. Other
    columns are ignored, and empty input produces no files.

    Files are renamed to their final name only when complete, and task retries use the same name.
    """
    spark = captures.sparkSession
    folder = create_output_dir(spark, path)
    payload = F.coalesce("payload", F.lit(b""))
    normalized = captures.select(
        "capture_id",
        "url",
        F.coalesce(F.unix_seconds("fetched_at"), F.lit(0)).alias("time"),
        "request",
        F.coalesce("response", F.lit("HTTP/1.1 200 OK")).alias("response"),
        "metadata",
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    content = F.to_json(F.struct(*normalized.drop("payload").columns))
    normalized = normalized.withColumn("key", F.md5(content))
    with working_space(spark) as result:
        originals = materialize(
            normalized.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max(F.struct("capture_id", "key", "url", "time")), F.count("*"))
            .toDF("digest", "original", "copies")
            .filter(F.col("copies") > 1)
        )
        joined = broadcast_or_salted_join(normalized, originals, ["digest"], "left")
        file_stats = joined.mapInArrow(
            partial(_write_file, folder, level), "file string, records long"
        )
        return result.store(file_stats)


def _write_file(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in text_chunk_ranges(batch["payload"])
    )
    records = (
        record
        for chunk in chunks
        for row in chunk.to_pylist()
        for record in _capture_to_records(row)
    )
    if (first_record := next(records, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, output_dir = resolve_file_system(folder)
    temp_path = files.join(output_dir, f"_{uuid.uuid4().hex}.open")
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
        for count, record in enumerate(chain([first_record], records), start=1):
            archive.write(zlib.compress(record, level, _GZIP_WBITS))
    file_system.move(temp_path, files.join(output_dir, name))
    yield pa.record_batch({"file": [files.join(folder, name)], "records": [count]})


def _capture_to_records(capture: dict[str, Any]) -> Iterator[bytes]:
    key = capture["key"]
    original = capture["original"]
    date = _format_date(capture["time"])
    response_id = _record_id(key, "response")

    def build_record(
        kind: str, record_id: str, content_type: str, block: bytes, extra_headers: dict
    ) -> bytes:
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": capture["url"],
            "Content-Type": content_type,
        }
        return format_record(headers | extra_headers, block)

    def build_concurrent_record(kind: str, content_type: str, block: bytes) -> bytes:
        extra_headers = {"WARC-Concurrent-To": response_id}
        return build_record(
            kind, _record_id(key, kind), content_type, block, extra_headers
        )

    if capture["request"] is not None:
        yield build_concurrent_record(
            "request",
            "application/http;msgtype=request",
            _format_http_head(capture["request"]),
        )
    kind, payload = "response", capture["payload"]
    digest = b32encode(bytes.fromhex(capture["digest"])).decode()
    headers = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if original and original["key"] != key:
        kind, payload = "revisit", b""
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"], "response"),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _format_date(original["time"]),
        }
    message = _format_http_head(capture["response"]) + payload
    yield build_record(
        kind, response_id, "application/http;msgtype=response", message, headers
    )
    if capture["metadata"] is not None:
        yield build_concurrent_record(
            "metadata", "application/warc-fields", format_fields(capture["metadata"])
        )


def _format_http_head(text: str) -> bytes:
    """Serialize an HTTP head, removing all blank lines and appending one as the terminator."""
    return b"\r\n".join(filter(None, text.encode().splitlines())) + b"\r\n\r\n"


def _record_id(key: str, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, kind + key).urn}>"


def _format_date(seconds: int) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(seconds))
