"""Sketch-based estimates match the exact results within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from firstdue.reports import queries
from firstdue.reports.arrears import PERCENTILES, arrears_quantiles
from tests.support.results import expected_result, collect_sorted_rows


def assert_quantiles(result_df, snapshots):
    groups = defaultdict(list)
    for day, product, balance, dpd in snapshots:
        if balance is not None and (dpd or 0) > 0:
            groups[day, product].append((balance, dpd))
    estimates = {tuple(row[:3]): row[3:] for row in collect_sorted_rows(result_df)}
    assert set(estimates) == {
        (*key, percentile) for key in groups for percentile in PERCENTILES
    }
    for (day, product, percentile), (row_count, *values) in estimates.items():
        assert row_count == len(groups[day, product])
        target_rank = row_count * percentile / 100
        tolerance = row_count / 100 + 1
        for value, column in zip(
            values, map(sorted, zip(*groups[day, product])), strict=True
        ):
            min_rank = bisect_left(column, value) + 1
            max_rank = bisect_right(column, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_quantiles_on_sample_data(spark, sample):
    columns = ["snapshot_date", "product", "balance", "dpd"]
    snapshots = expected_result("portfolio_union", sample).select(columns)
    assert_quantiles(
        queries.approx_arrears_quantiles(spark, sample), collect_sorted_rows(snapshots)
    )


def test_quantiles_handle_large_groups_and_balances_beyond_double_precision(spark):
    rng = random.Random(1)
    close_date = date(2024, 1, 31)
    balances = [Decimal(rng.randrange(-99, 10**7)) / 100 for _ in range(60_000)]
    rows = [(close_date, None, balance, rng.randrange(900)) for balance in balances]
    rows += [
        (close_date, "A", Decimal("9999999999999999.99"), 1),
        (close_date, "B", None, 1),
    ]
    schema = "snapshot_date date, product string, balance decimal(18,2), dpd int"
    assert_quantiles(arrears_quantiles(spark.createDataFrame(rows, schema)), rows)


def test_late_customers_per_period(spark, large):
    late_customers_by_period = defaultdict(list)
    history = expected_result("conform_history", large).select(
        ["obs_date", "customer_id", "obs_dpd"]
    )
    for row in history.drop_null().to_pylist():
        if row["obs_dpd"] > 0:
            for period in (f"{row['obs_date']:%Y-%m}", f"{row['obs_date']:%Y}", "all"):
                late_customers_by_period[period].append(row["customer_id"])
    assert collect_sorted_rows(queries.approx_late_customers(spark, large)) == [
        (
            period,
            len(customer_ids),
            pytest.approx(len(set(customer_ids)), rel=0.03, abs=2),
        )
        for period, customer_ids in sorted(late_customers_by_period.items())
    ]


def test_late_customers_returns_zero_total_for_empty_input(spark, empty):
    assert collect_sorted_rows(queries.approx_late_customers(spark, empty)) == [
        ("all", 0, 0)
    ]
