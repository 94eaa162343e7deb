"""Incrementally update stored tables without a full rebuild."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import all_not_null
from firstdue.functions.measures import sum_or_zero
from firstdue.operators.history import OBSERVATION_KEYS
from firstdue.operators.mart import mart_changes
from firstdue.operators.rows import max_row_per_key
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import run_concurrently
from firstdue.sources import files
from firstdue.sources.partitioned import month_key, write_partitions
from firstdue.sources.upserts import UpsertTable
from firstdue.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLOSE_DATE_COLUMN = "snapshot_date"
MART = "default_mart"
MART_CHANGES = "mart_changes"


def replay_run_as_of(run: PublishedScreening, as_of: date) -> PublishedScreening:
    """Return a point-in-time replay of `run` that publishes to its own warehouse section."""
    section = run.warehouse.section(f"replay_{as_of:%Y%m%d}")
    return PublishedScreening(run.inputs, run.config.replayed_at(as_of), section)


def merge_mart(warehouse: Warehouse, new_mart: DataFrame, run_id: str) -> DataFrame:
    """Update the stored mart to match `new_mart` and return the merge action for each row.

    The change log is written first. The mart is then rewritten from it, but only if any rows
    changed. A merge interrupted during the rewrite is completed by the next call.
    """
    if warehouse.sealed_by(MART) is None and (
        pending_run_id := warehouse.sealed_by(MART_CHANGES)
    ):
        _apply_changes(warehouse, pending_run_id)
        if pending_run_id == run_id:
            return warehouse.read(MART_CHANGES)
    mart_exists = warehouse.sealed_by(MART) is not None
    current_mart = warehouse.read(MART) if mart_exists else new_mart.limit(0)
    changes = warehouse.replace(MART_CHANGES, mart_changes(current_mart, new_mart))
    warehouse.seal(MART_CHANGES, run_id)
    if mart_exists and changes.filter(F.col("action") != "keep").isEmpty():
        warehouse.seal(MART, run_id)
    else:
        _apply_changes(warehouse, run_id)
    return changes


def _apply_changes(warehouse: Warehouse, run_id: str) -> None:
    changes = warehouse.read(MART_CHANGES)
    warehouse.replace(MART, changes.filter(F.col("action") != "delete").drop("action"))
    warehouse.seal(MART, run_id, warehouse.analyze(MART))


class CurrentHistory:
    """Maintains the latest version of each observation by upserting batches of conformed history."""

    SCHEMA = (
        "loan_id bigint, customer_id bigint, obs_date date, "
        "obs_dpd int, next_due date, loan_status string, loaded_at timestamp_ntz"
    )
    PRECEDENCE = ("loaded_at", "obs_dpd", "next_due", "loan_status")

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.table = UpsertTable(
            self.spark,
            warehouse.path("current_history"),
            self.SCHEMA,
            keys=OBSERVATION_KEYS,
            partition=month_key("obs_date"),
            combine=lambda versions: max_row_per_key(
                versions, OBSERVATION_KEYS, self.PRECEDENCE
            ),
        )
        self.rejects = warehouse.section("current_history_rejects")

    def upsert(self, batch: DataFrame, batch_name: str) -> None:
        """Upsert one batch. This is idempotent, and batches may arrive in any order.

        Rows with a null in any key column are written to a reject directory named `batch_name`.
        """
        has_key = all_not_null(*OBSERVATION_KEYS)
        versions = batch.filter(has_key).select(*OBSERVATION_KEYS, *self.PRECEDENCE)
        run_concurrently(
            self.spark,
            lambda: batch.filter(~has_key).write.parquet(
                self.rejects.path(batch_name), mode="overwrite"
            ),
            lambda: self.table.upsert(versions),
        )


def backfill_portfolio(
    warehouse: Warehouse, portfolio: DataFrame, start: date, end: date
) -> DataFrame:
    """Overwrite the stored portfolio's close-date partitions from `start` through `end`.

    Partitions outside the range are untouched. A partition in the range that is no longer in
    `portfolio` is emptied. Returns the full stored table.
    """
    path = warehouse.path("portfolio_by_close")
    in_range = F.col(CLOSE_DATE_COLUMN).between(start, end)
    write_partitions(portfolio.filter(in_range), path, CLOSE_DATE_COLUMN)
    reader = warehouse.spark.read.schema(portfolio.schema)
    stored_df = reader.parquet(path)
    stored_dates, source_dates = (
        df.filter(in_range).select(CLOSE_DATE_COLUMN).distinct()
        for df in (stored_df, portfolio)
    )
    for (close_date,) in stored_dates.subtract(source_dates).collect():
        log.warning("close %s was withdrawn and is now empty in %s", close_date, path)
        empty_df = portfolio.drop(CLOSE_DATE_COLUMN).limit(0)
        empty_df.write.parquet(
            files.join(path, f"{CLOSE_DATE_COLUMN}={close_date}"), mode="overwrite"
        )
    return reader.parquet(path).select(portfolio.columns)


def portfolio_totals(portfolio: DataFrame) -> DataFrame:
    """Compute control totals per close and product to reconcile a stored portfolio with its source."""
    return portfolio.groupBy("snapshot_date", "product").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("loan_id").alias("loans"),
        sum_or_zero("balance").alias("total_balance"),
    )
