"""Read WARC archives and assemble their records into one row per capture."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firstdue.llm.frames import salted_join
from firstdue.llm.runtime import prepare_workers, resolve_file_system
from firstdue.llm.warc_format import Fields, parse_fields, parse_records, split_http
from firstdue.operators.rows import union_all
from firstdue.sources.scratch import materialize

BATCH_BYTES = 4 << 20

_RESPONSE_TYPES = ("response", "revisit", "resource")
_FIELDS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
# Headers extracted into dedicated columns, keyed by column name.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
}
_CONCURRENT_TO = "warc-concurrent-to"
_EXTRACTED_HEADERS = {*_COLUMN_TO_HEADER.values(), _CONCURRENT_TO, "content-length"}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _COLUMN_TO_HEADER),
        ("concurrent_to", pa.list_(pa.string())),
        ("other_headers", _FIELDS_TYPE),
        ("http_head", pa.string()),
        ("fields", _FIELDS_TYPE),
        ("payload_bytes", pa.int64()),
        ("payload_sha1", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Stream the `.warc` and `.warc.gz` files at `path` into one row per record.

    HTTP messages are split into `http_head` and `payload`, and blocks of named fields are parsed
    into `fields`. `payload_bytes` and `payload_sha1` are computed from the bytes read. Missing
    headers are null, and a corrupt file fails the job with an error naming the file.

    Args:
        payloads: If False, leave `payload` null, for jobs that need only sizes and digests.
    """
    prepare_workers(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    file_paths = reader.load(path).select("_metadata.file_path")
    return file_paths.mapInArrow(
        partial(_read_files, payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per `capture` id, with its `response` and lists of `requests` and `metadata`.

    A capture is a response, revisit or resource record plus the request and metadata records linked
    to it by `WARC-Concurrent-To`. Links are undirected, transitive and may span files. Each record
    is assigned to the nearest response, with ties broken by smallest id. A record with no reachable
    response forms its own capture with a null response. Records are deduplicated, and those with
    other types or a null id are dropped.

    `records` is scanned multiple times, so it should be materialized.
    """
    is_response = F.col("type").isin(*_RESPONSE_TYPES)
    is_capture_record = is_response | F.col("type").isin("request", "metadata")
    records = records.where(is_capture_record & F.col("record_id").isNotNull())
    record = F.struct(*records.drop("concurrent_to").columns)

    def collect_records(record_type: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("type") == record_type, record)))

    return (
        salted_join(
            records,
            _resolve_linked_captures(records, is_response),
            ["record_id"],
            "left",
        )
        .groupBy(F.coalesce("capture", "record_id").alias("capture"))
        .agg(
            F.max(F.when(is_response, record)).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the `original` capture each revisit refers to, or null if unmatched or not a revisit.

    `captures` is scanned multiple times, so it should be materialized.
    """
    target = F.when(F.col("response.type") == "revisit", F.col("response.refers_to"))
    originals = captures.select(
        F.col("capture").alias("target"), F.struct("*").alias("original")
    )
    revisits = captures.where(target.isNotNull()).withColumn("target", target)
    resolved = salted_join(revisits, originals, ["target"], "left").drop("target")
    return resolved.unionByName(
        captures.where(target.isNull()), allowMissingColumns=True
    )


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of a named field in a capture's `metadata` records, or null."""
    fields = F.flatten(
        F.array_compact(F.transform(metadata, lambda record: record["fields"]))
    )
    return F.get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def _resolve_linked_captures(records: DataFrame, is_response: Column) -> DataFrame:
    """Map each linked non-response `record_id` to its `capture` by breadth-first search."""
    edges = records.select("record_id", F.explode("concurrent_to").alias("neighbour"))
    edges = edges.union(edges.select("neighbour", "record_id"))
    frontier = records.where(is_response).select("record_id").distinct()
    frontier = frontier.withColumn("capture", F.col("record_id"))
    assignments = []
    while True:
        edges = materialize(edges.join(frontier, "record_id", "left_anti").distinct())
        if assignments and (edges.isEmpty() or frontier.isEmpty()):
            return union_all(assignments)
        frontier = materialize(
            salted_join(edges, frontier.toDF("neighbour", "capture"), ["neighbour"])
            .groupBy("record_id")
            .agg(F.min("capture").alias("capture"))
        )
        assignments.append(frontier)


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        file_system, path = resolve_file_system(unquote(uri))
        try:
            with io.BufferedReader(
                file_system.open_input_stream(path), 1 << 20
            ) as stream:
                for headers, block in parse_records(stream):
                    rows.append(_record_to_row(headers, block, payloads))
                    buffered_bytes += len(block) + 100 * len(headers)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        except (ValueError, OSError) as error:
            raise ValueError(f"{uri} can't be read: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(headers: Fields, block: bytes, payloads: bool) -> dict[str, Any]:
    header_map = dict(headers)
    row: dict[str, Any] = {
        name: header_map.get(header) for name, header in _COLUMN_TO_HEADER.items()
    }
    row["concurrent_to"] = [value for name, value in headers if name == _CONCURRENT_TO]
    row["other_headers"] = [
        header for header in headers if header[0] not in _EXTRACTED_HEADERS
    ]
    content_type = (row["content_type"] or "").lower()
    if content_type.startswith("application/warc-fields"):
        return row | {"fields": parse_fields(block)}
    if content_type.startswith("application/http"):
        row["http_head"], block = split_http(block)
    payload_stats = {
        "payload_bytes": len(block),
        "payload_sha1": sha1(block).hexdigest(),
    }
    return row | payload_stats | {"payload": block if payloads else None}
