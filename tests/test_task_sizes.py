"""Stages that retain nearly every row scale their task count with the input to bound task size."""

from __future__ import annotations

import re

import pytest

from firstdue.catalogue import all_queries
from firstdue.operators import sizing
from firstdue.plans.options import DEFAULTS
from tests.support.results import assert_tables_equal, expected_result, get_initial_plan


def test_task_count_scales_with_input_size_within_bounds(spark):
    rows_per_task = sizing.BYTES_PER_TASK // 8
    task_counts = [
        sizing.estimate_task_count(spark.range(n * rows_per_task))
        for n in (0, 1, 20, 200, 10**6)
    ]
    assert task_counts == [1, 1, 20, 200, sizing.MAX_TASKS]
    assert sizing.estimate_task_count(spark.createDataFrame([(1,)], "id int")) == 1


@pytest.mark.parametrize("name", ["daily_dpd", "history_breaks"])
def test_daily_aggregation_has_bounded_task_size(spark, tangled, monkeypatch, name):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2000)
    task_count = sizing.estimate_task_count(
        DEFAULTS.screening(spark, tangled).raw_history
    )
    result_df = all_queries()[name](spark, tangled)
    plan = get_initial_plan(result_df)
    assert task_count > 8 and set(re.findall(r"Exchange \w+\(.*, (\d+)\)", plan)) == {
        str(task_count)
    }
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]
    assert_tables_equal(result_df, expected_result(name, tangled))
