"""Boundary-case loan histories for each rule, with hand-calculated expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from firstdue import FolderInputs, Screening
from firstdue.operators.mart import duplicate_loans
from firstdue.reports.sensitivity import window_sweep
from firstdue.sources.schemas import CALENDAR, CARDS, FINANCE, HISTORY, RETAIL
from tests.support.inputs import write_inputs
from tests.support.loans import (
    CONFIG,
    FIRST_DUE_DATE,
    Loan,
    day,
    loan_tables,
    observation,
)
from tests.support.results import collect_sorted_rows

CURRENT_HISTORY = "0:0 30:0 60:0 90:0"
UNPAID_HISTORY = "0:0 1:1 30:30 60:60 90:90"
OUTCOME_COLUMNS = ("fpd", "fpd_dpd", "spd", "never_pay", "risk_class", "latest_dpd")

CASES = {
    "always current": (
        Loan(1, (0, 0), CURRENT_HISTORY),
        ("No", 0, "No", "No", "Estable", 0),
    ),
    "never pays": (
        Loan(2, (19, 80), UNPAID_HISTORY),
        ("Si", 19, "Si", "Si", "Nunca pago", 90),
    ),
    "cured before the close": (
        Loan(3, (0, 0), "0:0 3:3 5:5 6:0 90:0"),
        ("Si", 3, "No", "No", "Estable", 0),
    ),
    "day 31 is only in the second window": (
        Loan(4, (0, 50), "0:0 30:0 31:1 90:60"),
        ("No", 0, "Si", "No", "En riesgo", 60),
    ),
    "day 30 is in both windows": (
        Loan(5, (0, 0), "0:0 30:1 31:0 90:0"),
        ("Si", 1, "Si", "No", "Estable", 0),
    ),
    "day 61 is in neither window": (
        Loan(6, (0, 20), "0:0 60:0 61:1 90:30"),
        ("No", 0, "No", "No", "En riesgo", 30),
    ),
    "arrears trail by the tolerance": (
        Loan(7, (4, 65), "0:0 16:1 45:30 90:75"),
        ("Si", 4, "Si", "Si", "Nunca pago", 75),
    ),
    "arrears trail by a day more": (
        Loan(8, (3, 64), "0:0 17:1 45:29 90:74"),
        ("Si", 3, "Si", "No", "En riesgo", 74),
    ),
    "fully cured": (
        Loan(9, (19, 80), "0:0 1:1 45:45 90:0"),
        ("Si", 19, "Si", "No", "Recuperado", 0),
    ),
    "partly cured": (
        Loan(10, (19, 80), "0:0 1:1 45:45 90:30"),
        ("Si", 19, "Si", "No", "Pagó después del FPD", 30),
    ),
    "late after the last close": (
        Loan(11, (0, 0), "0:0 60:0 90:5"),
        ("No", 0, "No", "No", "En Riesgo - No marcó FPD", 5),
    ),
    "unknown arrears at the closes": (
        Loan(12, (None, None), "0:0 90:0"),
        ("No", None, "No", "No", "Revisar", 0),
    ),
    "cured and last seen within the tolerance": (
        Loan(13, (0, 0), "0:0 2:2 10:0"),
        ("Si", 2, "No", "Si", "Nunca pago - Recuperado", 0),
    ),
    "last seen before it fell due": (
        Loan(14, (0, 0), "-5:0"),
        ("No", 0, "No", "Si", "Nunca pago - Recuperado", 0),
    ),
    "no history": (Loan(15, (19, 80), ""), ("Si", 19, "No", None, None, 19)),
    "product without a family": (
        Loan(16, (19, 80), UNPAID_HISTORY, product="LEASING"),
        ("Si", 19, None, None, None, 19),
    ),
    "noise in a retail id": (
        Loan(17, (19, 80), UNPAID_HISTORY, customer="1017á"),
        ("Si", 19, "Si", "Si", "Nunca pago", 90),
    ),
    "noise in a finance id": (
        Loan(18, (19, 80), UNPAID_HISTORY, feed=FINANCE, customer="1018á"),
        ("Si", 19, None, None, None, 19),
    ),
    "card without history": (Loan(19, (19, 80), "", feed=CARDS), None),
    "card with another reported due date": (
        Loan(
            20, (0, 0), "0:0 10:2 11:0 90:0", feed=CARDS, reported_due=date(2024, 1, 20)
        ),
        ("Si", 2, "Si", "No", "Estable", 0),
    ),
    "second holder without history": (
        Loan(21, (0, 0), ""),
        ("No", 0, "No", None, None, 0),
    ),
    "smallest arrears are not the first": (
        Loan(22, (19, 0), "0:0 30:30 40:10 50:0 90:0"),
        ("Si", 19, "Si", "No", "Estable", 0),
    ),
    "opened too early": (
        Loan(23, (19, 80), UNPAID_HISTORY, opened=date(2022, 12, 31)),
        None,
    ),
    "unreadable due date": (
        Loan(24, (19, 80), UNPAID_HISTORY, feed=FINANCE, reported_due=0),
        None,
    ),
    "day 60 is in the second window": (
        Loan(25, (0, 0), "0:0 60:1 61:0 90:0"),
        ("No", 0, "Si", "No", "Estable", 0),
    ),
}
FIRST_HOLDER = Loan(21, (0, 0), CURRENT_HISTORY, customer="7")


def collect_by_loan_id(df):
    return {row.loan_id: row for row in df.collect() if row.customer_id != 7}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    tables = loan_tables([*(loan for loan, _ in CASES.values()), FIRST_HOLDER])
    tables[CALENDAR].append({"close_date": day(19), "flag": "BPP"})
    return FolderInputs(spark, write_inputs(tmp_path_factory.mktemp("cases"), tables))


@pytest.fixture(scope="module")
def run(inputs):
    return Screening(inputs, CONFIG).share("default_mart")


@pytest.fixture(scope="module")
def mart(run):
    return collect_by_loan_id(run.default_mart)


@pytest.fixture
def screen(spark, tmp_path):
    def build_screening(tables, config=CONFIG):
        return Screening(FolderInputs(spark, write_inputs(tmp_path, tables)), config)

    return build_screening


@pytest.mark.parametrize("case", CASES)
def test_mart_row_matches_expected_outcome(mart, case):
    loan, expected = CASES[case]
    row = mart.get(loan.loan_id)
    assert (row and tuple(row[name] for name in OUTCOME_COLUMNS)) == expected


def test_joint_loan_is_the_only_duplicate(run):
    assert collect_sorted_rows(duplicate_loans(run.default_mart)) == [(21, 2)]


def test_status_is_empty_iff_never_pay_is_null(mart):
    statuses = {(row.never_pay is None, row.loan_status) for row in mart.values()}
    assert statuses == {(True, ""), (False, "VIGENTE")}


def test_finance_ids_are_not_cleaned(mart):
    assert (mart[17].customer_id, mart[18].customer_id) == (1017, None)


def test_card_uses_first_due_from_history_and_second_due_from_feed(mart):
    assert (mart[20].first_due, mart[20].second_due) == (
        FIRST_DUE_DATE,
        date(2024, 2, 19),
    )


def test_close_date_with_both_flags_does_not_duplicate_rows(run):
    assert run.fpd_at_close.count() == run.default_mart.count()


@pytest.mark.parametrize(("choice", "dpd"), [("smallest", 10), ("first", 30)])
def test_spd_dpd_uses_configured_strategy(inputs, choice, dpd):
    row = collect_by_loan_id(
        Screening(inputs, replace(CONFIG, spd_dpd=choice)).spd_result
    )[22]
    assert (row.spd_first_date, row.spd_dpd) == (day(30), dpd)


def test_spd_is_null_for_excluded_fpd_loans(inputs):
    mart = collect_by_loan_id(
        Screening(inputs, replace(CONFIG, spd_excludes_fpd=True)).default_mart
    )
    assert (mart[1].spd, mart[2].spd, mart[4].spd) == ("No", None, "Si")


def test_any_zero_dpd_day_after_due_date_can_count_as_payment(inputs):
    result = collect_by_loan_id(
        Screening(inputs, replace(CONFIG, payment_evidence="any")).never_pay_result
    )
    assert (result[13].never_pay, result[2].never_pay) == ("No", "Si")


def test_windows_tolerance_and_aliases_are_configurable(inputs):
    config = replace(
        CONFIG,
        fpd_window_days=31,
        spd_window_days=29,
        tolerance_days=16,
        product_aliases={**CONFIG.product_aliases, "LEASING": "PRESTAMO AUTO"},
    )
    mart = collect_by_loan_id(Screening(inputs, config).default_mart)
    assert (mart[4].fpd, mart[25].spd, mart[8].never_pay) == ("Si", "No", "Si")
    assert (mart[16].product, mart[16].risk_class) == ("PRESTAMO AUTO", "Nunca pago")


@pytest.mark.parametrize("exclusive", [False, True])
def test_window_sweep_matches_full_run_with_same_window_length(inputs, exclusive):
    config = replace(CONFIG, spd_excludes_fpd=exclusive)
    run = Screening(inputs, config)
    sweep_df = window_sweep(
        run.fpd_at_close, run.late_days, config, run.hot_loans, lengths=(2, 40)
    )
    rerun = Screening(inputs, replace(config, fpd_window_days=2, spd_window_days=2))
    flags = [(row.fpd == "Si", row.spd == "Si") for row in rerun.default_mart.collect()]
    fpd_count, spd_count = map(sum, zip(*flags, strict=True))
    assert collect_sorted_rows(sweep_df)[0] == (
        2,
        len(flags),
        fpd_count,
        spd_count,
        flags.count((True, True)),
    )


def test_product_aliased_to_card_uses_inferred_due_date(screen):
    config = replace(CONFIG, product_aliases={"PRESTAMO PERSONAL": CONFIG.card_product})
    run = screen(
        loan_tables([Loan(1, (0, 0), CURRENT_HISTORY, reported_due=day(5))]), config
    )
    assert collect_sorted_rows(run.portfolio_build.select("first_due")) == [
        (FIRST_DUE_DATE,),
        (FIRST_DUE_DATE,),
    ]


def test_fpd_evidence_matches_any_holder_but_spd_requires_same_holder(screen):
    tables = loan_tables([Loan(1, (0, 0), CURRENT_HISTORY)])
    tables[HISTORY].append(observation(1, 30, 4, customer_id="9"))
    run = screen(tables)
    assert collect_sorted_rows(run.fpd_evidence.select("customer_id", "min_dpd")) == [
        (9, 4)
    ]
    assert collect_sorted_rows(run.spd_evidence) == []


def test_product_change_fans_out_states_but_risk_class_uses_latest(screen):
    tables = loan_tables([Loan(1, (19, 80), "0:0 30:30")])
    tables[HISTORY].append(observation(1, 90, 0, product="PRESTAMO AUTO"))
    run = screen(tables)
    assert run.latest_state.count() == 4
    assert collect_sorted_rows(
        run.never_pay_result.select("last_obs_date", "risk_class")
    ) == [(day(90), "Recuperado")]


def test_out_of_scope_rows_count_only_through_last_in_scope_date(screen):
    tables = loan_tables(Loan(loan_id, (0, 0), "0:0 10:0") for loan_id in (1, 2, 3))
    tables[HISTORY] += [
        observation(1, 5, 5, opened_date=None),
        observation(2, 10, 10, opened_date=date(1900, 1, 1)),
        observation(3, 11, 11, opened_date=None),
    ]
    result_df = screen(tables).never_pay_result.select(
        "loan_id", "paid_in_window", "latest_dpd"
    )
    assert collect_sorted_rows(result_df) == [(1, 0, 0), (2, 0, 10), (3, 1, 0)]


def test_inference_cleans_new_customer_id_only_for_exact_card_product(screen):
    rows = [
        observation(1, 0, 0, customer_id_new="5á", product="TARJETA DE CREDITO"),
        observation(2, 0, 0, customer_id_new="5á", product="Tarjeta de credito"),
        observation(3, 0, 0, customer_id_new="5", product=None),
    ]
    inferred_df = screen({HISTORY: rows}).infer_first_due
    assert collect_sorted_rows(inferred_df) == [
        (1, 5, FIRST_DUE_DATE),
        (2, None, FIRST_DUE_DATE),
        (3, 5, FIRST_DUE_DATE),
    ]


@pytest.mark.parametrize(
    ("year", "first_due"), [(2026, FIRST_DUE_DATE), (2027, day(390))]
)
def test_lookback_is_relative_to_as_of_date(screen, year, first_due):
    rows = [observation(1, 0, 0), observation(1, 365, 0, next_due=day(390))]
    run = screen({HISTORY: rows}, replace(CONFIG, as_of=date(year, 1, 1)))
    assert collect_sorted_rows(run.infer_first_due.select("first_due")) == [
        (first_due,)
    ]


def test_evidence_can_change_which_restated_snapshot_is_kept(screen):
    tables = loan_tables([Loan(1, (2, 0), "9:9"), Loan(2, (2, 0), "1:1")])
    tables[RETAIL] += [
        {**row, "dpd": 0, "opened_date": day(-20)} for row in tables[RETAIL]
    ]
    result_df = screen(tables).fpd_result.select("loan_id", "fpd_dpd", "opened_date")
    assert collect_sorted_rows(result_df) == [(1, 9, day(-20)), (2, 2, day(-31))]


def test_replay_includes_only_rows_loaded_by_end_of_replay_date(screen):
    rows = [
        observation(1, 0, 0, loaded_at=datetime(2024, 2, 10, 23, 59, 59, 999999)),
        observation(2, 0, 0, loaded_at=None),
        observation(3, 0, 0, loaded_at=datetime(2024, 2, 11)),
        observation(4, 1, 0, loaded_at=None),
    ]
    run = screen({HISTORY: rows}, CONFIG.replayed_at(FIRST_DUE_DATE))
    assert collect_sorted_rows(run.conform_history.select("loan_id")) == [(1,), (2,)]
