"""Matching cards against the history shuffles only slightly more rows than it writes."""

from __future__ import annotations

from firstdue.operators import sizing
from firstdue.plans.options import DEFAULTS
from firstdue.sources.schemas import CARDS, HISTORY
from firstdue.streaming.conflicts import CardConflicts
from tests.support.effort import effort
from tests.support.inputs import to_feed_format, write_inputs
from tests.support.loans import day, observation
from tests.support.results import collect_sorted_rows


def test_non_conflicting_observations_are_shuffled_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 500)
    loan_ids = range(100)
    cards = [
        {"snapshot_date": day(1), "loan_id": n, "customer_id": str(1000 + n)}
        for n in loan_ids
    ]
    zero_dpd_rows = [
        observation(loan_id, offset, 0) for loan_id in loan_ids for offset in range(60)
    ]
    tables = {
        CARDS: [to_feed_format(CARDS, card | {"dpd": 0}) for card in cards],
        HISTORY: [*zero_dpd_rows, observation(7, 0, 5), observation(7, 0, 5)],
    }
    job = CardConflicts(DEFAULTS.screening(spark, write_inputs(tmp_path, tables)))
    with effort(spark) as metrics:
        result_df = job.replay(loads=1)
    assert collect_sorted_rows(result_df) == [(7, 1007, day(1), 0, day(0), 5)]
    assert job.observations.read().count() == len(zero_dpd_rows) + 1
    assert metrics.shuffled < 1.5 * len(zero_dpd_rows)
