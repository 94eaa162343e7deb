"""Readers for the five raw inputs. Each input is loaded lazily on first access."""

from __future__ import annotations

import copy
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstdue.sources import files
from firstdue.sources.schemas import (
    CALENDAR,
    CARDS,
    FINANCE,
    HISTORY,
    RETAIL,
    SCHEMAS,
    SchemaMismatchError,
    find_schema_mismatches,
)


class Inputs(ABC):
    """Base class that exposes the raw inputs as DataFrames with their declared schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Read an input by name."""

    @abstractmethod
    def delivered_schema(self, name: str) -> StructType:
        """Return the actual schema of an input."""

    @abstractmethod
    def version(self) -> str:
        """Return a fingerprint that changes whenever any input changes."""

    def reopened(self) -> Self:
        """Return a copy that reloads the inputs. A loaded input keeps its original file listing."""
        refreshed = copy.copy(self)
        for name in ("calendar", "finance", "cards", "retail", "history"):
            vars(refreshed).pop(name, None)
        return refreshed

    @cached_property
    def calendar(self) -> DataFrame:
        """Reporting dates and their flags."""
        return self.scan(CALENDAR)

    @cached_property
    def finance(self) -> DataFrame:
        """Snapshots of consumer-finance loans."""
        return self.scan(FINANCE)

    @cached_property
    def cards(self) -> DataFrame:
        """Snapshots of credit card accounts."""
        return self.scan(CARDS)

    @cached_property
    def retail(self) -> DataFrame:
        """Snapshots of all other loans."""
        return self.scan(RETAIL)

    @cached_property
    def history(self) -> DataFrame:
        """Dated observations of days past due, for all three feeds."""
        return self.scan(HISTORY)

    def check_schemas(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Validate schemas, raising an error that lists every missing or mistyped column."""
        mismatches = [
            mismatch
            for name in names
            for mismatch in find_schema_mismatches(name, self.delivered_schema(name))
        ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))


class FolderInputs(Inputs):
    """Inputs stored as `<folder>/<name>.parquet`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder)

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def delivered_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(self.path(name)).schema

    def version(self) -> str:
        return _fingerprint_files(self.spark, map(self.path, SCHEMAS))

    def path(self, name: str) -> str:
        """Return the path of an input."""
        return files.join(self.folder, f"{name}.parquet")


class CatalogInputs(Inputs):
    """Inputs read from catalog tables or views, whose column names and types may differ.

    Args:
        tables: Mapping from input name to table name.
        columns: Per-input mapping from declared to source column name, where they differ.

    Columns are cast to their declared types; values that cannot be cast become null.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, str],
        columns: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        super().__init__(spark)
        self.tables = tables
        self.columns = columns or {}

    def reopened(self) -> Self:
        for table in self.tables.values():
            self.spark.catalog.refreshTable(table)
        return super().reopened()

    def scan(self, name: str) -> DataFrame:
        source_df = self.spark.table(self.tables[name])
        available_columns = {column.lower() for column in source_df.columns}
        column_mapping = self.columns.get(name, {})
        projection = [
            F.col(source).try_cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name]
            if (source := column_mapping.get(field.name, field.name)).lower()
            in available_columns
        ]
        return source_df.select(projection)

    def delivered_schema(self, name: str) -> StructType:
        return self.scan(name).schema

    def version(self) -> str:
        return json.dumps(
            [[self._stamp(self.tables[name]) for name in SCHEMAS], self.columns]
        )

    def _stamp(self, table: str) -> str:
        """Fingerprint an unpartitioned table by file listing, other sources by input file names."""
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        if "Location" in details and "# Partition Information" not in details:
            return _fingerprint_files(self.spark, [details["Location"]])
        files_df = (
            self.spark.table(table).select(F.input_file_name().alias("name")).distinct()
        )
        digest = files_df.agg(
            F.bit_xor(F.when(F.col("name") != "", F.xxhash64("name")))
        ).first()[0]
        # Changes cannot be detected without input files, so always treat such a source as changed.
        return (
            uuid.uuid4().hex
            if digest is None
            else f"{digest} {details.get('View Text')}"
        )


def _fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    existing_paths = [path for path in paths if files.exists(spark, path)]
    # With the content column pruned, binaryFile only lists the files, and does so in parallel.
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
