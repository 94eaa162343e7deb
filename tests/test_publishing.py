"""Tests for publishing a run and resuming an interrupted run."""

from __future__ import annotations

import logging
import random
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstdue import FolderInputs, Options, PublishedScreening, Warehouse
from firstdue.plans import queries
from firstdue.plans.options import DEFAULTS
from firstdue.plans.publishing import TABLES
from firstdue.quality.queries import mart_staleness
from firstdue.reports.queries import default_rates
from firstdue.sources.schemas import CALENDAR, SCHEMAS
from firstdue.sources.scratch import scratch_scope
from tests.support.effort import effort
from tests.support.inputs import generate_edge_case_tables, write_inputs, write_rows
from tests.support.results import (
    assert_tables_equal,
    expected_result,
    sort_rows,
    collect_sorted_rows,
)
from tests.support.storage import list_data_files, to_local_path, stopped_at


def files_by_table(run):
    return {name: list_data_files(run.warehouse.path(name)) for name in TABLES}


def assert_fully_published(run, data_dir):
    for name in TABLES:
        published_df = run.inputs.spark.read.parquet(run.warehouse.path(name))
        assert_tables_equal(published_df, expected_result(name, data_dir))
        assert run.warehouse.has_statistics(name)


@pytest.fixture(scope="module")
def published(spark, tangled, tmp_path_factory):
    options = Options(warehouse=str(tmp_path_factory.mktemp("published")))
    options.screening(spark, tangled).run()
    return options


@pytest.fixture
def run(spark, tangled, published):
    return published.screening(spark, tangled)


def test_all_thirteen_tables_are_published_with_statistics(run, tangled):
    assert len(TABLES) == 13
    assert_fully_published(run, tangled)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("close_calendar", ["close_date"]),
        ("fpd_at_close", ["loan_id", "close_date"]),
        ("spd_result", ["loan_id", "snapshot_date"]),
    ],
)
def test_tables_with_sort_keys_are_written_in_order(run, name, order):
    parts = [pq.read_table(path, columns=order) for path in files_by_table(run)[name]]
    written_rows = [tuple(row.values()) for row in pa.concat_tables(parts).to_pylist()]
    assert written_rows == sort_rows(written_rows)


def test_second_run_rewrites_the_same_tables_and_reports_duplicates(
    run, tangled, caplog
):
    files_before = files_by_table(run)
    with caplog.at_level(logging.WARNING):
        PublishedScreening(run.inputs, run.config, run.warehouse).run()
    assert all(
        files != files_before[name] for name, files in files_by_table(run).items()
    )
    assert_fully_published(run, tangled)
    assert (
        f"{expected_result('duplicate_loans', tangled).num_rows} loans have several"
        in caplog.text
    )


def test_duplicate_loans_are_sorted_by_count_descending(spark, tangled, published):
    counts = [
        row["items"]
        for row in queries.duplicate_loans(spark, tangled, published).collect()
    ]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]


def test_reports_read_only_the_published_mart(spark, tangled, published, run):
    input_files = default_rates(spark, tangled, published).inputFiles()
    assert input_files and all("/default_mart/" in path for path in input_files)


def test_read_queries_do_not_modify_mart_from_another_run(
    spark, tangled, empty, published
):
    def get_file_mtimes():
        paths = to_local_path(published.warehouse).rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}

    queries.mart_replay(spark, tangled, published)
    mtimes_before = get_file_mtimes()
    later_options = published.with_rules(as_of=date(2027, 1, 1))
    assert_tables_equal(
        queries.mart_extract(spark, empty, later_options),
        expected_result("default_mart", tangled),
    )
    assert_tables_equal(
        queries.duplicate_loans(spark, empty, later_options),
        expected_result("duplicate_loans", tangled),
    )
    assert (
        mart_staleness(spark, empty, later_options).count()
        == expected_result("mart_replay", tangled).num_rows
    )
    as_published_options = replace(later_options, as_published=True)
    assert_tables_equal(
        default_rates(spark, empty, as_published_options),
        expected_result("default_rates", tangled),
    )
    assert get_file_mtimes() == mtimes_before


def test_as_published_raises_instead_of_building_missing_table(
    spark, tangled, tmp_path
):
    with pytest.raises(FileNotFoundError, match="not published: default_mart"):
        queries.mart_extract(
            spark, tangled, Options(warehouse=str(tmp_path), as_published=True)
        )


def test_statistics_survive_dropped_database_without_rescan(
    spark, tangled, published, run
):
    stats_before = collect_sorted_rows(queries.table_stats(spark, tangled, published))
    spark.sql(f"DROP DATABASE {run.warehouse.database} CASCADE")
    with effort(spark) as metrics:
        stats_after = collect_sorted_rows(
            queries.table_stats(spark.newSession(), tangled, published)
        )
    assert stats_after == stats_before and len(stats_after) == 30
    assert metrics.read <= len(SCHEMAS), "only the list of input files is read"


def test_mart_is_published_before_audit_table_and_scratch_is_cleaned_up(
    spark, tangled, tmp_path
):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    run = Options(warehouse=str(tmp_path)).screening(spark, tangled)
    paths_before = set(checkpoint_dir.glob("*"))
    with stopped_at(
        Warehouse, "replace", lambda _, name, *args: name == "latest_state"
    ):
        run.run()
    assert [name for name in TABLES if not run.warehouse.sealed_by(name)] == [
        "latest_state"
    ]
    assert set(checkpoint_dir.glob("*")) == paths_before
    assert_tables_equal(run.latest_state, expected_result("latest_state", tangled))


def test_resume_rebuilds_only_corrupted_tables_and_restores_catalog(
    spark, run, tangled
):
    files_before = files_by_table(run)
    files_before["fpd_result"][0].unlink()
    files_before["latest_state"][0].write_bytes(b"PAR1")
    spark.sql(f"DROP DATABASE {run.warehouse.database} CASCADE")
    with patch.object(
        Warehouse, "analyze", autospec=True, side_effect=Warehouse.analyze
    ) as spy:
        run.run()
    rebuilt_tables = {
        name
        for name, files in files_by_table(run).items()
        if files != files_before[name]
    }
    assert (
        rebuilt_tables
        == {"fpd_result", "latest_state"}
        == {call.args[1] for call in spy.mock_calls}
    )
    assert_fully_published(run, tangled)


def test_replay_does_not_modify_current_tables(spark, tangled, published, run):
    files_before = files_by_table(run)
    assert_tables_equal(
        queries.mart_replay(spark, tangled, published),
        expected_result("mart_replay", tangled),
    )
    assert files_by_table(run) == files_before


@pytest.mark.parametrize(
    ("step", "table"),
    [
        ("replace", "portfolio_build"),
        ("analyze", "spd_evidence"),
        ("seal", "default_mart"),
    ],
)
def test_resumed_run_overwrites_earlier_run(spark, tangled, tmp_path, step, table):
    options = Options(warehouse=str(tmp_path))
    options.with_rules(as_of=date(2024, 11, 8)).screening(spark, tangled).run()
    with stopped_at(Warehouse, step, lambda _, name, *args: name == table):
        options.screening(spark, tangled).run()
    resumed = options.screening(spark.newSession(), tangled)
    resumed.run()
    assert_fully_published(resumed, tangled)


def test_changed_input_triggers_new_run(spark, tmp_path):
    options = Options(warehouse=str(tmp_path / "warehouse"))
    for close_date in (date(2024, 1, 31), date(2024, 2, 29)):
        calendar = [{"close_date": close_date, "flag": "BPP"}]
        data_dir = write_inputs(tmp_path / "inputs", {CALENDAR: calendar})
        assert queries.close_calendar(spark, data_dir, options).collect() == [
            (close_date,)
        ]


def test_changed_partition_file_changes_input_version(spark, tmp_path):
    versions = set()
    for close_date in (date(2024, 1, 31), date(2024, 2, 29)):
        part_file = tmp_path / f"{CALENDAR}.parquet" / "year=2024" / "part.parquet"
        write_rows(part_file, CALENDAR, [{"close_date": close_date, "flag": "BPP"}])
        versions.add(FolderInputs(spark, tmp_path).version())
    assert len(versions) == 2


def test_mart_is_unaffected_by_input_order_and_duplicates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    shuffled_tables = {
        name: rng.sample(rows * 2, 2 * len(rows)) for name, rows in tables.items()
    }
    assert_tables_equal(
        DEFAULTS.screening(
            spark, write_inputs(tmp_path / "stirred", shuffled_tables)
        ).default_mart,
        expected_result("default_mart", write_inputs(tmp_path / "plain", tables)),
    )


@pytest.mark.parametrize(
    ("query", "columns"), [(queries.table_stats, 30), (queries.catalog_run, 144)]
)
def test_stored_statistics_are_exact_or_within_tolerance(spark, sample, query, columns):
    statistics = query(spark, sample).collect()
    tables = {
        name: expected_result(name, sample)
        for name in {row.stage for row in statistics}
    }
    assert (
        len({(row.stage, row.column_name) for row in statistics})
        == len(statistics)
        == columns
    )
    for row in statistics:
        column = tables[row.stage][row.column_name]
        distinct_count = len(column.drop_null().unique())
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_count == pytest.approx(distinct_count, rel=0.2, abs=2)


def test_database_option_alone_creates_persistent_warehouse(spark, tangled):
    options = Options(database="lasting")
    with scratch_scope():
        queries.close_calendar(spark, tangled, options)
    assert options.screening(spark, tangled).warehouse.has_statistics("close_calendar")
    assert_tables_equal(
        spark.table("lasting.close_calendar"),
        expected_result("close_calendar", tangled),
    )


@pytest.mark.parametrize("name", ["", "..", "a/b", "a; DROP TABLE b"])
def test_warehouse_rejects_unsafe_table_names(run, name):
    with pytest.raises(ValueError, match="not a valid"):
        run.warehouse.path(name)


def test_warehouse_never_overwrites_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "default_mart" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        Warehouse(spark, tmp_path).replace("default_mart", spark.range(1))
    assert unmanaged_file.exists()


def test_two_warehouses_cannot_share_a_catalog_table(spark, tmp_path):
    other_warehouse, owner_warehouse = (
        Warehouse(spark, tmp_path / name, "contested") for name in ("a", "año 100%")
    )
    for row_count in (1, 2):
        owner_warehouse.replace("loans", spark.range(row_count))
    with pytest.raises(FileExistsError):
        other_warehouse.replace("loans", spark.range(3))
    with pytest.raises(FileExistsError):
        other_warehouse.read("loans")
    assert owner_warehouse.read("loans").count() == 2
