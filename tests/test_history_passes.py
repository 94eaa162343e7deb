"""Test that strings are cleaned only after aggregation or filtering, to keep per-row cost low."""

from __future__ import annotations

from datetime import date, timedelta

from firstdue import Warehouse
from firstdue.functions.dates import parse_yyyymmdd
from firstdue.functions.sightings import unpack_observation_date, unpack_observation_dpd
from firstdue.plans.options import DEFAULTS
from firstdue.sources.schemas import HISTORY
from tests.support.inputs import write_inputs
from tests.support.results import get_initial_plan, collect_sorted_rows

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def make_screening(spark, data_dir, observations):
    """A run over observations of one loan. Their dirty ids and labels are made up for the test."""
    columns = ("customer_id", "product", "loan_status", "obs_date", "obs_dpd")
    loan = {"loan_id": 1, "opened_date": date(2024, 1, 10)}
    rows = [loan | dict(zip(columns, values, strict=True)) for values in observations]
    return DEFAULTS.screening(spark, write_inputs(data_dir, {HISTORY: rows}))


def get_plan_before_cleaning(df):
    """Return the part of the query plan between the history scan and customer id parsing."""
    return (
        get_initial_plan(df)
        .split(f"{HISTORY}.parquet")[0]
        .split("RLIKE")[-1]
        .split("FileScan")[0]
    )


def test_history_marks_are_aggregated_before_cleaning(spark, tangled):
    summary_df = DEFAULTS.screening(spark, tangled).history_marks
    assert "HashAggregate" in get_plan_before_cleaning(summary_df)
    assert "upper" not in get_initial_plan(summary_df).rsplit("Exchange", 1)[1]


def test_last_day_rows_are_filtered_before_cleaning(spark, tangled):
    last_day_df = DEFAULTS.screening(spark, tangled).last_day_rows
    assert "BroadcastHashJoin" in get_plan_before_cleaning(last_day_df)


def test_customer_id_and_product_variants_aggregate_to_one_row(spark, tmp_path):
    observations = [
        ("7", "PRESTAMO AUTO", "VIGENTE", MARCH, 0),
        ("á7", " prestamo de auto/moto", "al día", APRIL, 5),
        ("+007", "Prestamo Auto", " EN ATRASO", APRIL, 5),
        ("7", "PRESTAMO AUTO", "VIGENTE", None, 9),
    ]
    summary_df = make_screening(spark, tmp_path, observations).history_marks
    latest_df = summary_df.select(
        unpack_observation_date("latest"), unpack_observation_dpd("latest")
    )
    assert collect_sorted_rows(summary_df.drop("latest")) == [
        (1, 7, "PRESTAMO AUTO", "EN ATRASO", MARCH, APRIL)
    ]
    assert collect_sorted_rows(latest_df) == [(APRIL, 5)]


def test_last_observation_date_is_selected_per_holder(spark, tmp_path):
    observations = [
        ("7", "FINANCOMER", "en atraso", APRIL, 1),
        ("7á", "FINANCOMER", "en atraso", MAY, 31),
        ("8", "FINANCOMER", "al día", APRIL, 0),
        ("á8", "FINANCOMER", "AL DÍA", APRIL, 0),
    ]
    last_day_df = make_screening(spark, tmp_path, observations).last_day_rows
    assert collect_sorted_rows(last_day_df) == [
        (1, 7, MAY, 31, "EN ATRASO", 1),
        (1, 8, APRIL, 0, "AL DÍA", 2),
    ]


def test_parse_yyyymmdd_avoids_string_cast(spark):
    parsed_df = spark.range(20_230_000, 20_250_000).select(
        "id", parse_yyyymmdd("id").alias("day")
    )
    days = (date(2023, 1, 1) + timedelta(days=offset) for offset in range(365 + 366))
    assert collect_sorted_rows(parsed_df.dropna()) == [
        (int(f"{day:%Y%m%d}"), day) for day in days
    ]
    assert "string" not in get_initial_plan(parsed_df)


def test_publish_overrides_and_restores_aggregation_config(spark, tangled, monkeypatch):
    conf_key = "spark.sql.codegen.aggregate.map.twolevel.enabled"
    captured_values = []
    monkeypatch.setattr(
        Warehouse,
        "analyze",
        lambda *_: captured_values.append(spark.conf.get(conf_key)),
    )
    DEFAULTS.screening(spark, tangled).publish("close_calendar")
    assert captured_values == ["false"] and spark.conf.get(conf_key) == "true"
