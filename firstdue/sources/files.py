"""Helpers for small files and directory metadata on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, which Spark's catalog and readers resolve identically."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within a file system. The target must not already exist."""
    fs, source_path = resolve_path(spark, path)
    _, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List subdirectory names, excluding hidden ones such as Spark's staging directories."""
    fs, hadoop_path = resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return [name for name in names if not name.startswith((".", "_"))]


def get_file_stats(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return the file count and total bytes under `path`, or None if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, data: dict[str, Any]) -> None:
    """Write a small JSON object to `path`."""
    write_bytes(spark, path, json.dumps(data).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object. Return `{}` if the file is missing or malformed (e.g. truncated)."""
    if not exists(spark, path):
        return {}
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return {}
