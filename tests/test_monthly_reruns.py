"""Test that monthly reruns rescreen a loan only when its result could differ."""

from __future__ import annotations

from datetime import date, datetime

from firstdue import Options
from firstdue.quality.timeliness import MonthlyReruns, flag_maturity
from firstdue.sources.schemas import HISTORY
from tests.support.inputs import write_inputs
from tests.support.loans import CONFIG, Loan, loan_tables, observation
from tests.support.results import collect_sorted_rows


def test_only_loans_with_late_arriving_history_are_screened_twice_in_a_month(
    spark, tmp_path
):
    tables = loan_tables([Loan(1, (0, 0), "5:5"), Loan(2, (0, 0), "")])
    tables[HISTORY].append(observation(2, 5, 5, loaded_at=datetime(2024, 3, 2)))
    run = Options(CONFIG).screening(spark, write_inputs(tmp_path, tables))
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    by_loan_and_run = MonthlyReruns(run).portfolio_union.groupBy(
        "loan_id.loan_id", "loan_id.run_date"
    )
    assert collect_sorted_rows(by_loan_and_run.count()) == [
        (1, february, 1),
        (1, march, 1),
        (2, february, 2),
        (2, march, 1),
    ]
    assert collect_sorted_rows(flag_maturity(run).filter("loans > 0")) == [
        (february, "fpd", 2, 1, 2, 1, 0),
        (february, "never_pay", 2, 1, 2, 1, 0),
        (march, "spd", 2, 0, 0, 0, 0),
    ]
