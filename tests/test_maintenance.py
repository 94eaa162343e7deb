"""Test that merges, upserts and backfills can be safely repeated, reordered and interrupted."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from firstdue import Warehouse
from firstdue.plans.maintenance import (
    MART,
    CurrentHistory,
    backfill_portfolio,
    merge_mart,
)
from firstdue.plans.options import DEFAULTS
from firstdue.sources.loads import split_into_loads
from firstdue.sources.schemas import HISTORY
from firstdue.sources.upserts import UpsertTable
from tests.support.effort import effort
from tests.support.inputs import write_inputs
from tests.support.loans import observation
from tests.support.results import (
    assert_tables_equal,
    expected_result,
    collect_sorted_rows,
)
from tests.support.storage import list_data_files, stopped_at


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="module")
def run(spark, tangled):
    return DEFAULTS.screening(spark, tangled).share("default_mart", "portfolio_build")


@pytest.fixture(scope="module")
def earlier_mart(spark, tangled):
    return (
        DEFAULTS.replayed().screening(spark, tangled).share("default_mart").default_mart
    )


def distinct_actions(changes_df):
    return {action for (action,) in collect_sorted_rows(changes_df.select("action"))}


def test_merge_syncs_target_to_newer_or_older_mart(warehouse, run, earlier_mart):
    assert distinct_actions(merge_mart(warehouse, earlier_mart, "earlier")) == {
        "insert"
    }
    assert {"insert", "update", "keep"} <= distinct_actions(
        merge_mart(warehouse, run.default_mart, "now")
    )
    assert_tables_equal(warehouse.read(MART), run.default_mart)
    assert "delete" in distinct_actions(merge_mart(warehouse, earlier_mart, "earlier"))
    assert_tables_equal(warehouse.read(MART), earlier_mart)


def test_merge_is_idempotent_and_rewrites_no_files(warehouse, run):
    merge_mart(warehouse, run.default_mart, "now")
    files_before = list_data_files(warehouse.path(MART))
    assert distinct_actions(merge_mart(warehouse, run.default_mart, "now")) == {"keep"}
    assert list_data_files(warehouse.path(MART)) == files_before


def test_interrupted_merge_completes_on_retry_and_preserves_change_log(
    warehouse, run, earlier_mart
):
    merge_mart(warehouse, earlier_mart, "earlier")
    with stopped_at(Warehouse, "analyze", lambda *_: True):
        merge_mart(warehouse, run.default_mart, "now")
    list_data_files(warehouse.path(MART))[0].unlink()
    assert {"insert", "update", "keep"} <= distinct_actions(
        merge_mart(warehouse, run.default_mart, "now")
    )
    assert_tables_equal(warehouse.read(MART), run.default_mart)


def test_split_into_loads_assigns_each_row_exactly_once(run):
    loads = split_into_loads(run.conform_history, "loaded_at", 4)
    assert len(loads) == 4 and not any(load.isEmpty() for load in loads)
    assert_tables_equal(
        loads[0].union(loads[1]).union(loads[2]).union(loads[3]), run.conform_history
    )


def test_upsert_is_idempotent_and_order_independent(spark, warehouse, run, tangled):
    history = CurrentHistory(warehouse)
    history.table = replace(history.table, compact_every=3)
    loads = split_into_loads(run.conform_history, "loaded_at", 4)
    for load_index in (3, 0, 2, 0, 1):
        history.upsert(loads[load_index], f"load_{load_index}")
    assert_tables_equal(
        history.table.read(), expected_result("history_upsert", tangled)
    )
    assert_tables_equal(
        spark.read.option("recursiveFileLookup", True).parquet(history.rejects.root),
        run.conform_history.filter(
            "loan_id IS NULL OR customer_id IS NULL OR obs_date IS NULL"
        ),
    )


def test_upsert_interrupted_during_partition_rewrite_loses_no_data(
    spark, warehouse, tmp_path
):
    def upsert_rows(load_name, *rows):
        data_dir = write_inputs(tmp_path / load_name, {HISTORY: list(rows)})
        history.upsert(DEFAULTS.screening(spark, data_dir).conform_history, load_name)

    history = CurrentHistory(warehouse)
    upsert_rows(
        "first", observation(1, 0, 5), observation(2, 0, 6), observation(1, 60, 7)
    )
    april_files = list_data_files(f"{history.table.path}/partitions/part=202404")
    correction = observation(1, 0, None, loaded_at=datetime(2024, 3, 1))
    with stopped_at(UpsertTable, "_commit", lambda *_: True):
        upsert_rows("correction", correction)
    upsert_rows("correction", correction)
    with stopped_at(UpsertTable, "_commit", lambda *_: True):
        history.table.compact()
    list_data_files(f"{history.table.path}/partitions/part=202402/side=1")[0].unlink()
    for _ in range(2):
        upsert_rows(
            "sentinels",
            *(observation(3, 0, 8, obs_date=day) for day in (date.min, date.max)),
        )
        before_compaction = collect_sorted_rows(
            history.table.read().select("loan_id", "obs_dpd")
        )
        history.table.compact()
        after_compaction = collect_sorted_rows(
            history.table.read().select("loan_id", "obs_dpd")
        )
        assert (
            after_compaction
            == before_compaction
            == [(1, None), (1, 7), (2, 6), (3, 8), (3, 8)]
        )
    assert (
        list_data_files(f"{history.table.path}/partitions/part=202404")
        == april_files
        != []
    )


def test_single_row_upsert_writes_one_row(spark, warehouse, run, tmp_path):
    history = CurrentHistory(warehouse)
    history.upsert(run.conform_history, "everything")
    row = observation(2**33, 0, 1, obs_date=date(2024, 10, 31))
    correction_run = DEFAULTS.screening(
        spark, write_inputs(tmp_path / "load", {HISTORY: [row]})
    )
    with effort(spark) as metrics:
        history.upsert(correction_run.conform_history, "correction")
        history.table.read().toArrow()
    assert metrics.written == 1 and metrics.shuffled < 10


def test_backfill_overwrites_only_partitions_in_date_range(warehouse, run, caplog):
    portfolio_df = run.portfolio_build
    start_date = date(2025, 1, 1)
    end_date = date(2025, 8, 8)

    def list_earlier_partition_files():
        return [
            p
            for p in list_data_files(warehouse.root)
            if p.parent.name < f"snapshot_date={start_date}"
        ]

    backfill_portfolio(warehouse, portfolio_df, date(2023, 1, 1), date(2025, 2, 28))
    files_before = list_earlier_partition_files()
    for _ in range(2):
        assert_tables_equal(
            backfill_portfolio(warehouse, portfolio_df, start_date, end_date),
            portfolio_df,
        )
    filtered_df = portfolio_df.filter(F.col("snapshot_date") != date(2025, 1, 31))
    assert_tables_equal(
        backfill_portfolio(warehouse, filtered_df, start_date, end_date), filtered_df
    )
    assert [message[:16] for message in caplog.messages] == ["close 2025-01-31"]
    assert_tables_equal(
        backfill_portfolio(warehouse, portfolio_df, start_date, end_date), portfolio_df
    )
    assert list_earlier_partition_files() == files_before != []
