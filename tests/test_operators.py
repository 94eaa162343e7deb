"""Compare the general-purpose operators with brute-force results."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from firstdue.operators.ranking import rank_descending
from firstdue.operators.rows import top_n_per_key, max_row_per_key
from firstdue.operators.windows import window_join
from firstdue.session import settings
from tests.support.results import sort_rows, collect_sorted_rows


def test_max_row_per_key_orders_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        (1, None, "z"),
        (1, -5, "Z"),
        (1, -5, "É"),
        (1, -5, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, number int, text string")
    result_df = max_row_per_key(df, ["key"], ["number", "text"])
    assert collect_sorted_rows(result_df) == [(None, None, None), (1, -5, "É")]


def test_top_n_per_key_assigns_consecutive_row_numbers(spark):
    df = spark.createDataFrame(
        [(1, 3), (1, 2), (1, 2), (None, 9)], "key int, value int"
    )
    assert collect_sorted_rows(top_n_per_key(df, ["key"], ["value"], 2)) == [
        (None, 9, 1),
        (1, 2, 1),
        (1, 2, 2),
    ]


@pytest.mark.parametrize("days", [0, 3, 30])
def test_window_join_returns_each_match_once_across_unix_epoch(spark, days):
    rng = random.Random(days)

    def generate_rows(count):
        dates = [None, *(date(1969, 11, 1) + timedelta(n) for n in range(120))]
        return [(rng.choice([1, 2, None]), rng.choice(dates)) for _ in range(count)]

    observations = generate_rows(300)
    window_starts = generate_rows(60) * 2
    joined_df = window_join(
        spark.createDataFrame(observations, "key int, obs_date date"),
        spark.createDataFrame(window_starts, "key int, start date"),
        ["key"],
        "start",
        days,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (key, obs_date, start, (obs_date - start).days)
        for key, obs_date in observations
        for window_key, start in set(window_starts)
        if key
        and key == window_key
        and obs_date
        and start
        and 0 <= (obs_date - start).days <= days
    )


def test_rank_descending_handles_large_tie_across_many_range_partitions(spark):
    rng = random.Random(1)
    scores = [(rng.randrange(9), rng.randrange(30)) for _ in range(400)] + [
        (4, 4)
    ] * 200
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame(scores, "major int, minor int")
        ranked_df = rank_descending(df, ["major", "minor"], "rank")
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (*score, 1 + sum(other > score for other in scores)) for score in scores
    )
