"""Reports, quality checks and fraud signals on synthetic loans, with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstdue.fraud import network, patterns
from firstdue.fraud.evaluation import signal_precision
from firstdue.operators.skew import NO_KNOWN_HOT_KEYS
from firstdue.quality.consistency import cross_feed_loans
from firstdue.quality.coverage import unclassified_loans
from firstdue.reports import ageing
from firstdue.reports.arrears import fpd_cure_curve
from tests.support.loans import CONFIG, FIRST_DUE_DATE, day
from tests.support.results import collect_sorted_rows

KEY_SCHEMA = "loan_id long, customer_id long"
FLAGS_SCHEMA = "fpd string, spd string, never_pay string"
MONEY = "decimal(18,2)"
CARD = CONFIG.card_product


@pytest.fixture
def table(spark):
    def create_df(schema, rows):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema)
        ).coalesce(1)

    return create_df


@pytest.fixture
def suspects(table):
    return lambda *ids: table(
        "customer_id long, never_payer int", [(n, 1) for n in ids]
    )


def month(month_num):
    return date(2024, month_num, 1)


def test_loan_stacking_includes_day_30_but_not_day_31(table):
    offsets_by_customer = {1: (0, 10, 30), 2: (0, 10, 31), 3: (5, 5, 5)}
    loans = [
        (10 * c + n, c, day(d))
        for c, offsets in offsets_by_customer.items()
        for n, d in enumerate(offsets)
    ]
    mart_df = table(f"{KEY_SCHEMA}, {FLAGS_SCHEMA}", [(12, 1, "Si", "No", "No")])
    assert collect_sorted_rows(
        patterns.loan_stacking(table(f"{KEY_SCHEMA}, opened_date date", loans), mart_df)
    ) == [
        (12, 1, day(30), 2, "Si", "No"),
        *((loan_id, 3, day(5), 2, None, None) for loan_id in (30, 31, 32)),
    ]


def test_delinquency_interval_covers_days_1_to_31_after_observation(table):
    open_offsets = {1: 0, 2: 1, 3: 31, 4: 32, 5: 20, 6: 20}
    loans_df = table(
        f"{KEY_SCHEMA}, opened_date date",
        [(100, c, day(d)) for c, d in open_offsets.items()],
    )
    observations = [(1, customer_id, day(0), 5) for customer_id in open_offsets]
    observations += [
        (1, 5, day(19), 0),
        (1, 6, day(20), 0),
        (2, 6, day(3), 1),
        (100, 6, day(4), 9),
    ]
    intervals_df = patterns.get_delinquency_intervals(
        table(f"{KEY_SCHEMA}, obs_date date, dpd int", observations)
    )
    result_df = patterns.opened_while_late(
        loans_df, intervals_df, table(f"{KEY_SCHEMA}, {FLAGS_SCHEMA}", [])
    )
    assert collect_sorted_rows(result_df.select("customer_id", "late_loans")) == [
        (2, 1),
        (3, 1),
        (6, 2),
    ]


def test_card_bust_out_requires_at_least_90_percent_utilization_by_day_90(table):
    balances = [
        (1, 90, 90),
        (2, 10, "89.99"),
        (3, 91, 100),
        (4, 5, 95),
        (4, 6, 120),
        (5, 5, 99),
    ]
    cards_df = table(
        f"{KEY_SCHEMA}, snapshot_date date, balance {MONEY}, amount {MONEY}",
        [
            (loan_id, 1, day(offset), Decimal(balance), Decimal(100))
            for loan_id, offset, balance in balances
        ],
    )
    mart_df = table(
        f"{KEY_SCHEMA}, product string, opened_date date, {FLAGS_SCHEMA}",
        [
            (
                loan_id,
                1,
                CARD,
                FIRST_DUE_DATE,
                "No",
                "No" if loan_id == 5 else "Si",
                None,
            )
            for loan_id in range(1, 6)
        ],
    )
    result_df = patterns.card_bust_out(mart_df, cards_df, CONFIG)
    assert collect_sorted_rows(
        result_df.select("loan_id", "first_maxed_date", "peak_usage")
    ) == [
        (1, day(90), 0.9),
        (4, day(5), 1.2),
    ]


def test_fpd_spike_requires_five_defaults_and_150_percent_of_six_month_baseline(table):
    latest_counts = {
        "exact": (7, 6, 20),
        "below": (7, 6, 21),
        "few": (7, 4, 4),
        "stale": (8, 6, 6),
    }
    monthly_counts = [
        (product, *counts)
        for product, latest in latest_counts.items()
        for counts in ((1, 2, 10), latest)
    ]
    rows = [
        (product, 2024, month_num, "Si" if i < default_count else "No")
        for product, month_num, default_count, loan_count in monthly_counts
        for i in range(loan_count)
    ]
    fpd_df = table(
        "product string, report_year int, report_month int, fpd string", rows
    )
    result_df = patterns.detect_fpd_spikes(fpd_df).where("report_month > 1")
    assert collect_sorted_rows(
        result_df.select("product", "baseline_rate", "spike")
    ) == [
        ("below", 0.2, False),
        ("exact", 0.2, True),
        ("few", 0.2, False),
        ("stale", None, False),
    ]


def test_vintage_curves_count_loans_ever_over_30_dpd(table):
    states = [(1, 1, 0), (1, 2, 31), (1, 3, 0), (2, 1, 30), (2, 3, None)]
    rows = [
        (loan_id, month(month_num), dpd, date(2024, 1, 20))
        for loan_id, month_num, dpd in states
    ]
    portfolio_df = table(
        "loan_id long, month_start date, dpd int, opened_date date", rows
    )
    assert collect_sorted_rows(ageing.vintage_curves(portfolio_df)) == [
        (month(1), 0, 2, 0, 0.0),
        (month(1), 1, 2, 1, 0.5),
        (month(1), 2, 2, 1, 0.5),
    ]


def test_roll_forecast_applies_roll_rates(table):
    buckets = ["current", "current", "61_90", "over_90", "unknown"]
    rows = [(month(2), None, bucket) for bucket in buckets] + [(month(1), None, "1_30")]
    transitions = [
        ("current", "61_90"),
        ("current", "current"),
        ("61_90", "over_90"),
        ("61_90", "gone"),
    ]
    rates = [(None, *transition, 0.5) for transition in transitions] + [
        (None, "over_90", "current", 1.0)
    ]
    forecast_df = ageing.roll_forecast(
        table("month_start date, product string, bucket string", rows),
        table(
            "product string, from_bucket string, to_bucket string, roll_rate double",
            rates,
        ),
        months=3,
    )
    expected = {
        "61_90": [0.5] * 3,
        "current": [0, 0.5, 0.75],
        "over_90": [1] * 3,
        "unknown": [0] * 3,
    }
    assert collect_sorted_rows(
        forecast_df.select("bucket", "horizon", "expected_loans")
    ) == [
        (bucket, horizon, count)
        for bucket, counts in expected.items()
        for horizon, count in enumerate(counts, 1)
    ]


def test_cure_curve_censors_open_cases_at_last_observation(table):
    histories = {
        1: [(-40, 3), (-35, 0), (1, 1), (11, 0)],
        2: [(1, 1), (21, 0)],
        3: [(1, 1), (11, 11)],
        4: [(1, 1), (10, 10)],
        5: [(1, 1), (40, 40)],
    }
    observations = [
        (loan_id, 1, day(n), dpd)
        for loan_id, history in histories.items()
        for n, dpd in history
    ]
    fpd_rows = [(loan_id, 1, "A", FIRST_DUE_DATE, "Si") for loan_id in histories]
    curve_df = fpd_cure_curve(
        table(f"{KEY_SCHEMA}, product string, first_due date, fpd string", fpd_rows),
        table(f"{KEY_SCHEMA}, obs_date date, obs_dpd int", observations),
        NO_KNOWN_HOT_KEYS,
    )
    assert collect_sorted_rows(curve_df) == [
        ("A", 10, 4, 1, 0.75),
        ("A", 20, 2, 1, 0.375),
    ]


def test_propagate_risk_single_iteration(table, suspects):
    holdings_df = network.get_distinct_holdings(
        table(KEY_SCHEMA, [(10, 1), (10, 2), (11, 2), (12, 3), (13, 4)]),
        NO_KNOWN_HOT_KEYS,
    )
    scores = collect_sorted_rows(
        network.risk_propagation(holdings_df, suspects(1, 3), passes=1)
    )
    assert [score for *_, score in scores] == pytest.approx(
        [0.15 + 0.85 / 2, 0.85 / 4, 1, 0]
    )


def test_aliases_include_cycles_and_superseded_ids(table, suspects):
    id_pairs = [
        ("1", "2"),
        ("2", "1"),
        ("5", "4"),
        ("5", "6á"),
        ("7", "6"),
        ("8", "9"),
        ("3", "03"),
    ]
    history_df = table(
        "customer_id string, customer_id_new string, obs_date date",
        [(*pair, day(n) if n else None) for n, pair in enumerate(id_pairs)],
    )
    result_df = network.never_payer_aliases(
        network.get_customer_id_changes(history_df, CONFIG), suspects(1, 3, 5)
    )
    assert collect_sorted_rows(result_df) == [
        (2, 1, 1),
        (4, 4, 5),
        (6, 4, 5),
        (7, 4, 5),
    ]


def test_re_ageing_requires_consecutive_months_and_non_decreasing_balance(table):
    # Values are (product, January DPD, January balance, later month, later DPD, later balance).
    loans = {
        1: ("A", 31, 100, 2, 0, 100),
        2: (None, 90, 100, 2, 30, 101),
        3: (CARD, 31, 100, 2, 0, 150),
        4: ("A", 30, 100, 2, 0, 100),
        5: ("A", 90, 100, 2, 31, 100),
        6: ("A", 31, 100, 2, 0, 99),
        7: ("A", 31, 100, 3, 0, 100),
        8: ("A", 31, 0, 2, 0, 0),
        9: ("A", 31, 100, 2, -1, 100),
    }
    rows = [
        (loan_id, product, month(month_num), month(month_num), dpd, Decimal(balance))
        for loan_id, (product, *states) in loans.items()
        for month_num, dpd, balance in ([1, *states[:2]], states[2:])
    ]
    state_schema = f"month_start date, snapshot_date date, dpd int, balance {MONEY}"
    result_df = patterns.reaged_loans(
        table(f"loan_id long, product string, {state_schema}", rows), CONFIG
    )
    assert collect_sorted_rows(result_df.select("loan_id", "conclusive")) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_double_counted_balance_excludes_largest_feed_balance(table):
    def create_feed_df(*rows):
        snapshots = [
            (loan_id, month(n), balance and Decimal(balance))
            for loan_id, n, balance in rows
        ]
        return table(f"loan_id long, snapshot_date date, balance {MONEY}", snapshots)

    feeds = {
        "finance": create_feed_df(
            (1, 1, 70), (1, 1, 60), (2, 1, 5), (2, 1, 5), (3, 1, None), (None, 1, 9)
        ),
        "retail": create_feed_df((1, 1, 100), (2, 2, 5), (3, 1, 8), (None, 1, 9)),
    }
    assert collect_sorted_rows(cross_feed_loans(feeds)) == [
        (1, month(1), 2, 70),
        (3, month(1), 2, 0),
    ]


def test_unclassified_loans_report_first_matching_reason(table):
    loans = [
        (1, None, None),
        (2, 1, None),
        (3, 1, "A"),
        (4, 1, "A"),
        (5, 1, "A"),
        (6, 1, "A"),
    ]
    fpd_df = table(f"{KEY_SCHEMA}, product string, balance {MONEY}, fpd string", loans)
    evaluated_df = table(
        f"{KEY_SCHEMA}, product string",
        [(2, 1, None), (4, 1, "B"), (5, 1, None), (6, 1, "A")],
    )
    reasons = [
        "unknown_id",
        "no_family",
        "no_history",
        "product_changed",
        "product_changed",
    ]
    result_df = unclassified_loans(fpd_df, evaluated_df).select("loan_id", "reason")
    assert collect_sorted_rows(result_df) == list(enumerate(reasons, start=1))


def test_written_off_loan_counts_as_loss_for_each_holder(table):
    holdings = [
        (1, 1, 2024, "Si"),
        (1, 2, 2024, "No"),
        (2, 1, 2024, "Si"),
        (1, None, 2024, "Si"),
    ]
    mart_df = table(f"{KEY_SCHEMA}, report_year int, {FLAGS_SCHEMA}", holdings)
    history_df = table(
        f"{KEY_SCHEMA}, loan_status string",
        [(1, 9, "CASTIGADO")] * 2 + [(2, 1, "AL DÍA")],
    )
    result_df = signal_precision(
        mart_df, history_df, {"list": table("customer_id long", [(2,), (2,)])}
    )
    assert collect_sorted_rows(result_df.drop("report_year")) == [
        ("fpd", 3, 2, 2, 1, 0.5, 0.5),
        ("list", 3, 2, 1, 1, 1.0, 0.5),
        ("never_pay", 3, 2, 0, 0, None, 0.0),
        ("spd", 3, 2, 0, 0, None, 0.0),
    ]
