"""End-to-end tests for each CLI command, from arguments to written output."""

from __future__ import annotations

import json

import pytest

from firstdue import Warehouse
from firstdue.cli import main
from firstdue.plans.maintenance import CurrentHistory
from firstdue.sources.schemas import HISTORY, SCHEMAS
from tests.support.inputs import write_rows
from tests.support.loans import observation
from tests.support.results import assert_tables_equal, expected_result
from tests.support.storage import list_data_files


@pytest.fixture
def firstdue(spark, tangled, tmp_path):
    def run_cli(*args):
        common_args = [
            "--inputs",
            tangled,
            "--warehouse",
            tmp_path,
            "--as-of",
            "2025-08-08",
        ]
        main([str(arg) for arg in (*args, *common_args)])

    return run_cli


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: spark.read.parquet(str(tmp_path / table_name))


def test_run_rewrites_output_only_with_rebuild_flag(
    firstdue, stored, tangled, tmp_path
):
    firstdue("run")
    initial_files = list_data_files(str(tmp_path))
    firstdue("run")
    assert list_data_files(str(tmp_path)) == initial_files
    firstdue("run", "--rebuild")
    assert not set(list_data_files(str(tmp_path))) & set(initial_files)
    assert_tables_equal(
        stored("default_mart"), expected_result("default_mart", tangled)
    )


def test_reads_inputs_from_catalog_tables_with_custom_names(
    spark, stored, tangled, tmp_path
):
    raw_warehouse = Warehouse.temporary(spark)
    for name in SCHEMAS:
        raw_warehouse.link(
            "arrears" if name == HISTORY else name, f"{tangled}/{name}.parquet"
        )
    input_args = (
        f"--input-database {raw_warehouse.database} --input-table {HISTORY} arrears"
    )
    main(
        f"query mart_extract {input_args} --warehouse {tmp_path} --as-of 2025-08-08".split()
    )
    assert_tables_equal(
        stored("default_mart"), expected_result("default_mart", tangled)
    )


def test_merge_and_backfill(firstdue, stored, tangled):
    firstdue("merge")
    firstdue("backfill", "--first", "2023-01-31")
    portfolio = expected_result("portfolio_build", tangled)
    assert_tables_equal(
        stored("default_mart"), expected_result("default_mart", tangled)
    )
    assert_tables_equal(
        stored("portfolio_by_close").select(portfolio.column_names), portfolio
    )


def test_upsert_and_stream(spark, firstdue, stored, tmp_path):
    load_path = tmp_path / "landing" / HISTORY / "monday.parquet"
    write_rows(load_path, HISTORY, [observation(1, 0, 3), observation(1, 0, 4)])
    firstdue("upsert", "--load", load_path, "--name", "monday", "--compact")
    firstdue("stream", "history_ingest", "--landing", tmp_path / "landing")
    assert CurrentHistory(Warehouse(spark, tmp_path)).table.read().count() == 1
    assert stored("history_ingest/observations").count() == 2


def test_query_applies_config_file_and_writes_csv(spark, firstdue, tangled, tmp_path):
    config_path = tmp_path / "rules.json"
    output_dir = tmp_path / "out"
    config_path.write_text(json.dumps({"spd_excludes_fpd": True}))
    firstdue(
        "query",
        "spd_result",
        "--config",
        config_path,
        "--output",
        output_dir,
        "--format",
        "csv",
    )
    expected_df = spark.createDataFrame(expected_result("spd_excluding_fpd", tangled))
    assert_tables_equal(
        spark.read.csv(str(output_dir), expected_df.schema, header=True), expected_df
    )


def test_query_fails_if_output_directory_exists(firstdue, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        firstdue("query", "clean_id", "--output", tmp_path)


def test_queries_command_lists_available_queries(capsys):
    main(["queries"])
    assert "holder_rings" in capsys.readouterr().out
