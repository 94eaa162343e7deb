"""Jobs that write warehouse tables. Each returns its result as read back from the warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.flags import SIGNALS
from firstdue.operators import mart
from firstdue.operators.rows import union_with_label
from firstdue.plans import maintenance
from firstdue.plans.options import DEFAULTS, Options
from firstdue.plans.publishing import (
    FPD_TABLES,
    NEVER_PAY_TABLES,
    PORTFOLIO_TABLES,
    SPD_TABLES,
    TABLES,
    tables_through,
)
from firstdue.session import run_concurrently
from firstdue.sources import files
from firstdue.sources.inputs import FolderInputs
from firstdue.sources.loads import split_into_loads
from firstdue.sources.schemas import SCHEMAS
from firstdue.sources.warehouse import Warehouse


def default_mart(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the full screening, write all 13 tables and return the mart of flags and risk classes."""
    return options.screening(spark, data_dir).run()


def close_calendar(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the reporting close dates covered by the run."""
    return options.screening(spark, data_dir).publish("close_calendar")


def portfolio_build(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the portfolio built from the three feeds, with each loan's effective first due date."""
    return options.screening(spark, data_dir).publish(*PORTFOLIO_TABLES)


def fpd_at_close(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the snapshots from each loan's first due month, flagged if past due."""
    return options.screening(spark, data_dir).publish("fpd_at_close")


def fpd_result(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the first payment default (FPD) flag for each holding."""
    return options.screening(spark, data_dir).publish(*FPD_TABLES)


def spd_candidates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the snapshots eligible for the second payment default (SPD) check."""
    return options.screening(spark, data_dir).publish("spd_candidates")


def spd_evidence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the holdings observed past due in a second payment window."""
    return options.screening(spark, data_dir).publish("spd_evidence")


def spd_result(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the SPD flag for each candidate, with its audit trail."""
    return options.screening(spark, data_dir).publish(*SPD_TABLES)


def fpd_spd(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the portfolio, FPD and SPD jobs, and write the joined FPD and SPD flags."""
    return options.screening(spark, data_dir).publish(*tables_through("fpd_spd"))


def latest_state(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write every snapshot with its holding's latest observed days past due and status."""
    return options.screening(spark, data_dir).publish("latest_state")


def payment_evidence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write whether each holding's history contains evidence of payment."""
    return options.screening(spark, data_dir).publish("payment_evidence")


def never_pay_result(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the never-pay flag and risk class for each holding."""
    run = options.screening(spark, data_dir).share("portfolio_build")
    return run.publish(*NEVER_PAY_TABLES)


def mart_extract(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the published mart. If it does not exist, build and publish only that table."""
    return options.screening(spark, data_dir).published("default_mart")


def duplicate_loans(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return loans with multiple rows in the published mart, ordered by row count descending."""
    return mart.duplicate_loans(mart_extract(spark, data_dir, options))


def table_stats(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the portfolio and the mart, and return their stored column statistics."""
    table_names = ("portfolio_build", "default_mart")
    run = options.screening(spark, data_dir)
    run.publish(*table_names)
    return run.warehouse.statistics(*table_names)


def catalog_run(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the screening from one catalog database to another; return statistics for all 13 tables.

    If `options.input_database` is unset, the input files are first registered in a new database.
    """
    if options.input_database is None:
        folder_inputs = FolderInputs(spark, data_dir)
        raw_warehouse = Warehouse.temporary(spark)
        for name in SCHEMAS:
            location = files.qualify_path(spark, folder_inputs.path(name))
            raw_warehouse.link(options.input_tables.get(name, name), location)
        options = replace(options, input_database=raw_warehouse.database)
    run = options.screening(spark, None)
    run.run()
    return run.warehouse.statistics(*TABLES)


def mart_replay(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the mart as of the earlier run date, using only the history available at that time."""
    earlier = maintenance.replay_run_as_of(
        options.screening(spark, data_dir), options.earlier_run
    )
    return earlier.publish("default_mart")


def run_restart(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    stop_after: str = "spd_result",
    days_since_last_run: int = 31,
) -> DataFrame:
    """Simulate stopping and resuming a run over the previous run's tables; return row counts."""
    options = options.in_new_warehouse(spark)
    last_run_date = options.config.as_of - timedelta(days=days_since_last_run)
    options.with_rules(as_of=last_run_date).screening(spark, data_dir).run()
    options.screening(spark, data_dir).publish(*tables_through(stop_after))
    resumed_run = options.screening(spark, data_dir)
    resumed_run.run()
    row_counts = {
        name: resumed_run.warehouse.read(name).groupBy().count() for name in TABLES
    }
    return union_with_label(row_counts, "stage").withColumnRenamed("count", "row_count")


def mart_merge(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Merge the current run into the earlier run's mart, and return the merge action per row."""
    options = options.in_new_warehouse(spark)
    run = options.screening(spark, data_dir)
    earlier = options.replayed().screening(spark, data_dir)
    _, new_mart = run_concurrently(
        spark, lambda: earlier.publish("default_mart"), lambda: run.default_mart
    )
    changes = maintenance.merge_mart(run.warehouse, new_mart, run.run_id)
    return changes.select(*HOLDING_KEYS, "action", *SIGNALS, "risk_class", "latest_dpd")


def history_upsert(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS, loads: int = 3
) -> DataFrame:
    """Upsert each load into the current history, so that corrections replace earlier records."""
    run = options.screening(spark, data_dir)
    current_history = maintenance.CurrentHistory(run.warehouse)
    for load_id, load_df in enumerate(
        split_into_loads(run.conform_history, "loaded_at", loads), 1
    ):
        current_history.upsert(load_df, f"load_{load_id}")
    return current_history.table.read()


def portfolio_backfill(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    stored_through: date = date(2025, 2, 28),
    reload_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Write the portfolio by close date, reload an overlapping range, and return control totals."""
    run = options.screening(spark, data_dir).share("portfolio_build")
    portfolio = run.portfolio_build
    config = run.config
    maintenance.backfill_portfolio(
        run.warehouse, portfolio, config.first_close, stored_through
    )
    backfilled = maintenance.backfill_portfolio(
        run.warehouse, portfolio, reload_from, config.as_of
    )
    return maintenance.portfolio_totals(backfilled)
