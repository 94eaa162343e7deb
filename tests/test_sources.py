"""Tests for reading and validating inputs, and for scratch storage in the shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firstdue import CatalogInputs, FolderInputs, Options, Screening
from firstdue.operators.queries import conform_history
from firstdue.plans.options import DEFAULTS
from firstdue.quality.queries import input_validation
from firstdue.sources import scratch as scratch_space
from firstdue.sources.schemas import HISTORY, RETAIL, SCHEMAS, SchemaMismatchError
from firstdue.sources.scratch import ScratchFolder, scratch_scope, shared_folder
from tests.support.inputs import write_inputs
from tests.support.loans import observation
from tests.support.results import (
    assert_tables_equal,
    expected_result,
    collect_sorted_rows,
)
from tests.support.storage import to_local_path


def test_catalog_inputs_support_custom_names_and_types(spark, tangled):
    session = spark.newSession()
    for name in SCHEMAS:
        df = FolderInputs(session, tangled).scan(name)
        if name == RETAIL:
            df = df.withColumn("account", F.col("loan_id").cast("string")).drop(
                "loan_id"
            )
        if name == HISTORY:
            noon = F.col("obs_date").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
            df = df.withColumn("obs_date", noon)
        df.createTempView(f"raw_{name}")
    tables = {name: f"raw_{name}" for name in SCHEMAS}
    inputs = CatalogInputs(session, tables, {RETAIL: {"loan_id": "ACCOUNT"}})
    assert_tables_equal(
        Screening(inputs, DEFAULTS.config).default_mart,
        expected_result("default_mart", tangled),
    )
    assert inputs.version() == inputs.version()
    with pytest.raises(
        SchemaMismatchError, match="retail_snapshots.loan_id is missing"
    ):
        CatalogInputs(session, tables).check_schemas()


def test_validation_reports_every_schema_mismatch(spark, tmp_path):
    data_dir = write_inputs(tmp_path, {})
    path = tmp_path / f"{RETAIL}.parquet"
    retail = pq.read_table(path).drop_columns(["dpd", "amount"])
    pq.write_table(retail.append_column("DPD", pa.array([], pa.string())), path)
    with pytest.raises(SchemaMismatchError) as exc_info:
        input_validation(spark, data_dir)
    assert str(exc_info.value) == (
        "retail_snapshots.dpd is string, expected int; retail_snapshots.amount is missing"
    )


def test_quarantine_stores_raw_rows_with_failed_rules_and_is_overwritten(
    spark, tmp_path
):
    options = Options(warehouse=str(tmp_path / "warehouse"))

    def validate_and_read_quarantine(*rows):
        input_validation(
            spark, write_inputs(tmp_path / "inputs", {HISTORY: list(rows)}), options
        )
        quarantine_df = spark.read.parquet(f"{options.warehouse}/quarantine/{HISTORY}")
        return [row.asDict() for row in quarantine_df.drop("loaded_at").collect()]

    valid = observation(1, 0, 0, customer_id="7á")
    invalid = observation(2, 0, -1, customer_id=" 7.0")
    assert (
        validate_and_read_quarantine(valid, invalid, invalid)
        == [{**invalid, "failed_rules": ["bad_customer", "bad_dpd"]}] * 2
    )
    assert validate_and_read_quarantine(valid) == []


def test_scratch_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        assert collect_sorted_rows(scratch.store(spark.range(2))) == [(0,), (1,)]
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not to_local_path(scratch.path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_query_without_materialization_needs_no_shared_folder(
    spark, tangled, monkeypatch
):
    monkeypatch.delattr(scratch_space, "shared_folder")
    assert not conform_history(spark, tangled).isEmpty()


def test_temporary_warehouse_is_dropped_on_scope_exit(spark, tangled):
    with scratch_scope():
        run = DEFAULTS.screening(spark, tangled)
        run.publish("close_calendar")
    assert not to_local_path(run.warehouse.root).exists()
    assert not spark.catalog.databaseExists(run.warehouse.database)
