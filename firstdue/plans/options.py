"""Options that every query accepts in addition to a Spark session and an input directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from firstdue.config import ScreeningConfig
from firstdue.plans.publishing import PublishedScreening
from firstdue.sources import files
from firstdue.sources.inputs import CatalogInputs, FolderInputs, Inputs
from firstdue.sources.schemas import SCHEMAS
from firstdue.sources.warehouse import Warehouse

# Queries default to fixed dates rather than today so that results are reproducible.
RUN_DATE = date(2025, 8, 8)
EARLIER_RUN_DATE = date(2024, 12, 15)


@dataclass(frozen=True)
class Options:
    """Execution options for a query.

    Attributes:
        config: The screening's business parameters.
        warehouse: The directory for stored tables, models and streaming checkpoints. Tables
            already completed there by the same run are reused instead of rebuilt.
        database: The catalog database for the warehouse tables. If `warehouse` is unset, it also
            determines the warehouse location under `spark.sql.warehouse.dir`. If both are unset,
            queries that write data use a scratch directory under `spark.checkpoint.dir`.
        earlier_run: The past run date used by queries that replay or compare runs.
        input_database: Read the inputs from this catalog database instead of the input directory.
        input_tables: Table name overrides for inputs in `input_database`.
        as_published: Read the warehouse's completed tables as is, regardless of which run wrote
            them, and never overwrite them.
    """

    config: ScreeningConfig = field(
        default_factory=lambda: ScreeningConfig(as_of=RUN_DATE)
    )
    warehouse: str | None = None
    database: str | None = None
    earlier_run: date = EARLIER_RUN_DATE
    input_database: str | None = None
    input_tables: Mapping[str, str] = field(default_factory=dict)
    as_published: bool = False

    def inputs(self, spark: SparkSession, data_dir: str | None) -> Inputs:
        """Return the five inputs from `input_database` if it is set, otherwise from `data_dir`."""
        if self.input_database is None:
            return FolderInputs(spark, data_dir)
        tables = {name: self.input_tables.get(name, name) for name in SCHEMAS}
        return CatalogInputs(
            spark, {n: f"{self.input_database}.{t}" for n, t in tables.items()}
        )

    def screening(
        self, spark: SparkSession, data_dir: str | None
    ) -> PublishedScreening:
        """Create a screening run over the configured inputs."""
        inputs = self.inputs(spark, data_dir)
        root = self.warehouse
        if root is None and self.database is None:
            return PublishedScreening(inputs, self.config)
        root = root or files.join(
            spark.conf.get("spark.sql.warehouse.dir"), f"{self.database}.db"
        )
        warehouse = Warehouse(spark, root, self.database)
        return PublishedScreening(
            inputs, self.config, warehouse, resume=True, as_published=self.as_published
        )

    def in_new_warehouse(self, spark: SparkSession) -> Options:
        """Return a copy with a new temporary warehouse, for queries that need an empty one."""
        root = Warehouse.temporary(spark).root
        return replace(self, warehouse=root, database=None, as_published=False)

    def with_rules(self, **overrides: Any) -> Options:
        """Return a copy with the given business parameters overridden."""
        return replace(self, config=replace(self.config, **overrides))

    def replayed(self) -> Options:
        """Return a copy for the earlier run date, limited to the history known at that time."""
        return replace(self, config=self.config.replayed_at(self.earlier_run))


DEFAULTS = Options()
