"""Test that large loads are split and written without any task buffering its entire input."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from firstdue.operators import sizing
from firstdue.plans.options import DEFAULTS
from firstdue.sources.partitioned import MonthlyTable
from firstdue.sources.schemas import HISTORY
from firstdue.streaming.ingest import HistoryIngest
from firstdue.streaming.signals import NeverPayWatch
from tests.support.effort import effort
from tests.support.results import assert_tables_equal


@pytest.mark.parametrize("job_type", [HistoryIngest, NeverPayWatch])
def test_replay_splits_history_into_loads_without_sorting(spark, tangled, job_type):
    job = job_type(DEFAULTS.screening(spark, tangled))
    job.prepare, job.start = Mock(), Mock()
    with effort(spark) as metrics:
        job.replay()
    assert metrics.written > 0 and metrics.writer_memory == 0
    landing_df = spark.read.parquet(f"{job.folder.path('landing')}/{HISTORY}")
    assert landing_df.select("load").distinct().count() == 3
    assert_tables_equal(landing_df.drop("load"), job.run.inputs.history)


def test_large_load_appends_only_missing_rows_with_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2000)

    def make_df(row_count):
        day_expr = "date_add(DATE '2024-01-01', int(id % 90)) AS day"
        return spark.range(row_count).selectExpr("nullif(id, 0) AS value", day_expr)

    table = MonthlyTable(spark, f"{tmp_path}/table", "value bigint, day date", "day")
    with effort(spark) as metrics:
        table.add_missing(make_df(1000).union(make_df(1000)))
        table.add_missing(make_df(3000))
    assert all(
        "rangepartitioning(day" in plan and "REBALANCE" not in plan
        for plan in metrics.plans
    )
    assert metrics.written == 3000
    assert_tables_equal(table.read(), make_df(3000))
