"""The storage directory and catalog database for a lender's published tables."""

from __future__ import annotations

import hashlib
import re
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from firstdue.operators.rows import create_literal_df
from firstdue.sources import files
from firstdue.sources.scratch import ScratchFolder

_STATISTICS_SCHEMA = "stage string, column_name string, row_count long, null_count long, distinct_count long"


class Warehouse:
    """Parquet tables in `<root>/<name>`, registered in one database of the session's catalog.

    `seal` marks a table as complete by writing a commit record (receipt) with its run ID, file
    metadata and statistics. Receipts are stored in the warehouse, so later applications can use
    them to distinguish a given run's complete table from a missing, partial or stale one.

    Args:
        database: Defaults to a name derived from `root` to avoid collisions between warehouses.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = _validate_identifier(database or f"firstdue_{digest[:16]}")
        self._creating = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in a `ScratchFolder` that drops its databases on release."""
        scratch = ScratchFolder(spark)
        warehouse = cls(spark, scratch.path)
        scratch.before_release.append(warehouse._drop_databases)
        return warehouse

    def path(self, name: str) -> str:
        """Return the directory for a table or other job output."""
        return files.join(self.root, _validate_identifier(name))

    def section(self, name: str) -> Warehouse:
        """Return a nested warehouse with its own subdirectory and database."""
        return Warehouse(self.spark, self.path(name), f"{self.database}_{name}")

    def table_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_identifier(name)}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with `df` and return the stored table.

        Raises `FileExistsError` rather than overwrite a directory or catalog table that this
        warehouse does not own.
        """
        receipt_path = self._receipt_path(name)
        if files.exists(self.spark, self.path(name)) and not files.exists(
            self.spark, receipt_path
        ):
            raise FileExistsError(
                f"{self.path(name)} exists and is not a table of this warehouse"
            )
        if not self._is_registered(name):
            self._create_database()
        files.write_json(self.spark, receipt_path, {})
        df.write.saveAsTable(
            self.table_name(name),
            format="parquet",
            mode="overwrite",
            path=self.path(name),
        )
        return self.spark.table(self.table_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, re-registering it if it is missing from the catalog."""
        table = self.table_name(name)
        if self._is_registered(name):
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table)
        self._create_database()
        return self.spark.catalog.createTable(table, self.path(name), "parquet")

    def link(self, name: str, location: str) -> None:
        """Register Parquet files at `location` as an external table. They are never modified."""
        self._create_database()
        self.spark.catalog.createTable(self.table_name(name), location, "parquet")

    def analyze(self, name: str) -> dict[str, list[int]]:
        """Compute catalog statistics for a table and all its columns.

        Returns the row, null and approximate distinct counts per column, for `seal` to persist.
        """
        table = self.table_name(name)
        self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
        # Use the JVM catalog because SQL would require one DESCRIBE statement per column.
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        table_stats = catalog.getTable(*table.lower().split(".")).stats().get()

        def get_column_counts(column: str) -> list[int]:
            col_stats = table_stats.colStats().apply(column)
            counts = (
                table_stats.rowCount(),
                col_stats.nullCount(),
                col_stats.distinctCount(),
            )
            return [int(str(count.get())) for count in counts]

        return {
            column: get_column_counts(column)
            for column in self.spark.table(table).columns
        }

    def has_statistics(self, name: str) -> bool:
        """Return whether a table is complete and has saved statistics."""
        return bool(self._receipt(name).get("statistics"))

    def statistics(self, *names: str) -> DataFrame:
        """Return saved statistics per `stage` and column without querying tables or the catalog."""
        missing = [name for name in names if not self.has_statistics(name)]
        if missing:
            raise FileNotFoundError(
                f"no statistics in {self.root} on {', '.join(missing)}"
            )
        stats_rows = [
            (name, column, *counts)
            for name in names
            for column, counts in self._receipt(name)["statistics"].items()
        ]
        return create_literal_df(self.spark, stats_rows, _STATISTICS_SCHEMA)

    def seal(
        self, name: str, run_id: str, statistics: dict[str, list[int]] | None = None
    ) -> None:
        """Write a receipt marking a table as completed by the given run.

        If `statistics` is omitted and the table is unchanged, existing statistics are preserved.
        """
        receipt = {
            "run_id": run_id,
            "footprint": files.get_file_stats(self.spark, self.path(name)),
            "statistics": statistics or self._receipt(name).get("statistics"),
        }
        files.write_json(self.spark, self._receipt_path(name), receipt)

    def sealed_by(self, name: str) -> str | None:
        """Return the ID of the run that completed a table, or None if incomplete or modified."""
        return self._receipt(name).get("run_id")

    def _receipt(self, name: str) -> dict[str, Any]:
        """Return a table's receipt if it matches the current files, otherwise an empty dict."""
        receipt = files.read_json(self.spark, self._receipt_path(name))
        if receipt and receipt["footprint"] == files.get_file_stats(
            self.spark, self.path(name)
        ):
            return receipt
        return {}

    def _is_registered(self, name: str) -> bool:
        """Return whether a table is in the catalog, raising if it points to another location."""
        if not self.spark.catalog.tableExists(self.table_name(name)):
            return False
        location = self._details(name).get("Location")
        if location != self.path(name):
            raise FileExistsError(
                f"{self.table_name(name)} is in {location}, not this warehouse"
            )
        return True

    def _details(self, name: str) -> dict[str, str]:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.table_name(name)}")
        return {row.col_name: row.data_type for row in details_df.collect()}

    def _receipt_path(self, name: str) -> str:
        return files.join(self.root, "_receipts", f"{_validate_identifier(name)}.json")

    def _create_database(self) -> None:
        """Create the database in its own directory so that dropping it deletes no table data."""
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder"
        with self._creating:
            self.spark.sql(statement, {"folder": files.join(self.root, "_database")})

    def _drop_databases(self) -> None:
        for (database,) in self.spark.sql(
            f"SHOW DATABASES LIKE '{self.database}*'"
        ).collect():
            self.spark.sql(f"DROP DATABASE {database} CASCADE")


def _validate_identifier(name: str) -> str:
    """Validate that `name` is safe for use in paths and SQL, with no separators or quotes."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid table or database name")
    return name
