"""Hot keys are distributed across tasks without changing results, and scans read only needed data."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstdue import FolderInputs
from firstdue.catalogue import all_queries
from firstdue.fraud.patterns import with_recent_loans
from firstdue.operators import history, skew
from firstdue.operators.prefilter import possible_matches
from firstdue.operators.rows import sort_for_output
from firstdue.operators.skew import (
    HotKeys,
    sample_keys,
    skew_aware_join,
    replicate_rows,
)
from firstdue.plans.options import DEFAULTS
from firstdue.sources.schemas import HISTORY, SCHEMAS
from tests.support.effort import effort
from tests.support.results import (
    assert_tables_equal,
    get_executed_plan,
    expected_result,
    sort_rows,
    get_initial_plan,
    collect_sorted_rows,
)

ROW_COUNT = 600_000


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def in_several_files(spark, tangled, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("split")
    for name in SCHEMAS:
        df = FolderInputs(spark, tangled).scan(name)
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_skewed_df(session, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return session.range(0, ROW_COUNT, numPartitions=16).select(key.alias("key"), "id")


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_duplicate_rows_are_salted(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_df(cluster, 0).drop("id")
    lookup_df = cluster.range(10).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    hot_keys = HotKeys.find(sample_keys(skewed_df), ["key"])
    assert len(hot_keys.pieces) == 1
    assert (
        max_partition_share(skew_aware_join(skewed_df, lookup_df, ["key"], "left"))
        > 0.33
    )
    assert (
        max_partition_share(
            skew_aware_join(skewed_df, lookup_df, ["key"], "left", hot_keys)
        )
        < 0.2
    )


def test_null_keys_are_distributed_without_salting(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_df(cluster, None).drop("id")
    lookup_df = cluster.range(10).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    detected_keys = HotKeys.find(sample_keys(skewed_df), ["key"])
    assert not detected_keys and detected_keys.many_unknown
    for hot_keys in (detected_keys, skew.NO_KNOWN_HOT_KEYS):
        assert (
            max_partition_share(
                skew_aware_join(skewed_df, lookup_df, ["key"], "left", hot_keys)
            )
            < 0.2
        )


def test_hot_key_in_single_partition_is_redistributed(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_df(cluster, 0).coalesce(1)
    hot_keys = HotKeys.find(sample_keys(skewed_df), ["key"])
    lookup_df = cluster.range(10).toDF("key")
    assert (
        max_partition_share(
            skew_aware_join(skewed_df, lookup_df, ["key"], "left", hot_keys)
        )
        < 0.2
    )


def test_recent_loans_salts_hot_customer_with_same_day_loans(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    loans_df = make_skewed_df(cluster, 0).toDF("customer_id", "loan_id")
    loans_df = loans_df.withColumn("opened_date", F.lit("2024-03-01").cast("date"))
    salted_df = with_recent_loans(
        loans_df, hot=HotKeys.find(sample_keys(loans_df), ["customer_id"])
    )
    assert max_partition_share(with_recent_loans(loans_df)) > 0.33
    assert max_partition_share(salted_df) < 0.2
    assert (
        salted_df.filter(F.col("recent_loans") == ROW_COUNT // 3 - 1).count()
        == ROW_COUNT // 3
    )


def test_all_hot_keys_are_split_regardless_of_key_count(cluster):
    df = cluster.range(150 * 2 * skew.ROWS_PER_PIECE).select(
        (F.col("id") % 150).alias("key")
    )
    hot_keys = HotKeys.find(sample_keys(df), ["key"])
    assert len(hot_keys.pieces) == 150 and min(hot_keys.pieces.values()) > 1


def test_aggregated_side_is_not_reshuffled_without_hot_keys(cluster):
    df = cluster.range(1000).select((F.col("id") % 10).alias("key"))
    hot_keys = HotKeys.find(sample_keys(df), ["key"])
    joined_df = skew_aware_join(
        df, df.groupBy("key").count(), ["key"], "left", hot_keys
    )
    assert get_initial_plan(joined_df).count("Exchange") == 2


def test_aqe_splits_unsalted_skewed_keys_between_aggregations(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = make_skewed_df(cluster, 0)
    counts_df = skewed_df.groupBy("key").count()

    def uses_aqe_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key").max("id", "count")
        )

    assert uses_aqe_skew_join(skew_aware_join(skewed_df, counts_df, ["key"]))
    assert not uses_aqe_skew_join(skewed_df.join(counts_df, "key"))


def test_sort_splits_duplicate_rows_across_files(cluster, tmp_path):
    sort_for_output(make_skewed_df(cluster, 0).drop("id"), "key").write.parquet(
        f"{tmp_path}/out"
    )
    rows_per_file_df = (
        cluster.read.parquet(f"{tmp_path}/out").groupBy("_metadata.file_name").count()
    )
    assert max(size for _, size in rows_per_file_df.collect()) < ROW_COUNT * 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    df = cluster.createDataFrame(
        [(1, 1), (1, None), (2, 1)] * 9 + [(3, 3)], "a int, b int"
    )
    lookup_rows = [
        (1, 1, "x"),
        (1, 1, "y"),
        (1, None, "z"),
        (3, 3, None),
        (2**32 + 2, 1, "wide"),
    ]
    lookup_df = cluster.createDataFrame(lookup_rows, "a bigint, b int, found string")
    hot_keys = HotKeys.find(df, ["a", "b"])
    assert len(hot_keys.pieces) == 2 and hot_keys.many_unknown
    assert_tables_equal(
        skew_aware_join(df, lookup_df, ["a", "b"], how, hot_keys),
        df.join(lookup_df, ["a", "b"], how),
    )


@pytest.mark.parametrize("spread", [False, True])
def test_replicate_rows_numbers_every_copy_across_chunks(spark, spread):
    counts = {
        "a": 1,
        None: 2,
        "b": skew.ROWS_PER_PIECE,
        "c": 2 * skew.ROWS_PER_PIECE + 1,
    }
    df = spark.createDataFrame(counts.items(), "name string, copies bigint")
    expected = [
        (name, copy + 1) for name, copies in counts.items() for copy in range(copies)
    ]
    assert collect_sorted_rows(replicate_rows(df, "copies", spread)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("rows", "copies"), [(1, 10 * ROW_COUNT), (ROW_COUNT, 1)])
def test_replicate_rows_distributes_large_counts_and_duplicate_rows(
    cluster, rows, copies
):
    duplicates_df = cluster.range(0, rows, numPartitions=200).select(
        F.lit(copies).alias("copies")
    )
    assert (
        max_partition_share(replicate_rows(duplicates_df, "copies", spread=True)) < 0.2
    )


@pytest.mark.parametrize(
    "name",
    [
        "mart_extract",
        "fpd_spd",
        "latest_state",
        "never_pay_flag",
        "observation_sequence",
        "spd_excluding_fpd",
        "dpd_reconciliation",
        "fpd_cure_curve",
        "risk_propagation",
        "loan_stacking",
        "opened_while_late",
    ],
)
def test_results_are_unchanged_when_all_frequent_keys_are_salted(
    cluster, monkeypatch, tangled, in_several_files, name
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    assert all(DEFAULTS.screening(cluster, in_several_files).hot_keys)
    assert_tables_equal(
        all_queries()[name](cluster, in_several_files), expected_result(name, tangled)
    )


def get_parquet_scans(df):
    """Return the input name, columns and pushed filters of each Parquet scan in the plan."""
    pattern = r"Location: .*/(\w+)\.parquet.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"
    return [
        (name, set(re.findall(r"(\w+):", columns)), filters)
        for name, filters, columns in re.findall(pattern, get_initial_plan(df))
    ]


def test_portfolio_scans_each_feed_once_with_date_filter_pushdown(cluster, tangled):
    portfolio_df = DEFAULTS.screening(cluster, tangled).portfolio_build
    feed_filters = [
        filters
        for name, _, filters in get_parquet_scans(portfolio_df)
        if name.endswith("_snapshots")
    ]
    assert len(feed_filters) == 3
    for column in ("opened_date", "snapshot_date"):
        assert all(
            f"GreaterThanOrEqual({column}," in filters for filters in feed_filters
        )


def test_last_day_rows_are_selected_before_history_shuffle(
    cluster, sample, tangled, monkeypatch
):
    # Simulate enough holdings to saturate the last-day bitmap, so the prefilter drops no rows.
    monkeypatch.setattr(history, "possible_matches", lambda df, *_: df)
    states_df = DEFAULTS.screening(cluster, tangled).latest_state
    assert_tables_equal(states_df, expected_result("latest_state", tangled))
    run = DEFAULTS.screening(cluster, sample)
    last_day_df = run.last_day_rows
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_initial_plan(last_day_df)
    )
    with effort(cluster) as metrics:
        last_day_df.write.format("noop").mode("overwrite").save()
    assert 0 < metrics.shuffled < 0.5 * run.inputs.history.count()


def test_run_has_bounded_scan_count_per_input(cluster, tangled, monkeypatch):
    calls, find_each = [], HotKeys.find_each
    monkeypatch.setattr(
        HotKeys, "find_each", lambda *args: calls.append(args) or find_each(*args)
    )
    with effort(cluster) as metrics:
        DEFAULTS.screening(cluster, tangled).run()
    scan_counts = Counter(
        re.findall(r"Location: .*/(\w+)\.parquet", "".join(metrics.plans))
    )
    assert len(calls) == 1 and scan_counts[HISTORY] <= 5
    assert [
        count for name, count in scan_counts.items() if name.endswith("_snapshots")
    ] == [1, 1, 1]


def test_prefilter_keeps_all_matches_with_few_false_positives(cluster):
    df = cluster.range(100_000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    candidates = set(collect_sorted_rows(possible_matches(df, keys_df, ["key"])))
    assert set(collect_sorted_rows(keys_df)) <= candidates and len(candidates) < 1010


def test_late_days_prunes_columns_and_pushes_down_dpd_filter(cluster, tangled):
    [(_, columns, filters)] = get_parquet_scans(
        DEFAULTS.screening(cluster, tangled).late_days
    )
    assert columns == {"loan_id", "customer_id", "obs_date", "obs_dpd"}
    assert "GreaterThan(obs_dpd,0)" in filters


def test_ids_are_cleaned_once_per_row(cluster, tangled):
    assert (
        get_initial_plan(DEFAULTS.screening(cluster, tangled).daily_dpd).count("RLIKE")
        == 1
    )
