"""Streaming results are independent of arrival order, batch boundaries and failures."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest

from firstdue import Options
from firstdue.plans.options import DEFAULTS
from firstdue.sources.schemas import CARDS, HISTORY
from firstdue.streaming.conflicts import CardConflicts
from firstdue.streaming.ingest import HistoryIngest
from firstdue.streaming.monitors import ArrearsCases, LateWindows
from firstdue.streaming.signals import DefaultAlerts, NeverPayWatch
from tests.support.effort import effort
from tests.support.inputs import (
    to_feed_format,
    generate_edge_case_tables,
    write_inputs,
    write_rows,
)
from tests.support.loans import (
    CONFIG,
    FIRST_DUE_DATE,
    Loan,
    day,
    loan_tables,
    observation,
)
from tests.support.results import (
    assert_tables_equal,
    expected_result,
    collect_sorted_rows,
)
from tests.support.storage import stopped_at

JOBS = [
    HistoryIngest,
    DefaultAlerts,
    NeverPayWatch,
    LateWindows,
    ArrearsCases,
    CardConflicts,
]


class StreamJobHarness:
    """Delivers rows to a streaming job, recreating the job on each run to simulate a restart."""

    def __init__(self, spark, folder, job_type, tables, config=DEFAULTS.config):
        self.data_dir = write_inputs(folder / "inputs", tables)
        self.landing = folder / "landing"
        options = Options(config, warehouse=str(folder / "warehouse"))
        self.new_job = lambda: job_type(options.screening(spark, self.data_dir))
        self.deliveries = 0

    def deliver(self, source, rows):
        self.deliveries += 1
        staging_path = self.landing / source / ".incoming"
        write_rows(staging_path, source, rows)
        return staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def catch_up(self, **kwargs):
        job = self.new_job()
        job.start(str(self.landing), **kwargs).awaitTermination()
        return job


@pytest.fixture
def one_loan(spark, tmp_path):
    tables = loan_tables([Loan(1, (0, 0), "")])
    return lambda job_type: StreamJobHarness(spark, tmp_path, job_type, tables, CONFIG)


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.name)
def test_batch_retry_is_idempotent_with_random_arrival_order(spark, tmp_path, job_type):
    tables = generate_edge_case_tables(seed=3)
    rng = random.Random(job_type.name)
    harness = StreamJobHarness(spark, tmp_path, job_type, tables)
    for source in job_type.sources:
        rows = rng.sample(tables[source], len(tables[source]))
        for start in range(3):
            harness.deliver(source, rows[start::3])
    with stopped_at(
        job_type,
        "write_batch",
        lambda _job, _batch, batch_id: batch_id == 1,
        after=True,
    ):
        harness.catch_up(max_batch_bytes=1)
    job = harness.catch_up(max_batch_bytes=1)
    assert_tables_equal(
        job.result(), expected_result(f"stream_{job.name}", harness.data_dir)
    )
    if job_type is HistoryIngest:
        history_df = DEFAULTS.screening(spark, harness.data_dir).conform_history
        null_key_df = history_df.filter(
            "loan_id IS NULL OR customer_id IS NULL OR obs_date IS NULL"
        )
        assert_tables_equal(spark.read.parquet(job.rejects).drop("batch"), null_key_df)


def test_late_arriving_row_in_backdated_file_merges_two_cases(one_loan):
    harness = one_loan(ArrearsCases)
    harness.deliver(
        HISTORY, [observation(1, 0, 1), observation(1, 62, 2), observation(1, 94, 3)]
    )
    assert len(collect_sorted_rows(harness.catch_up().result())) == 3
    os.utime(harness.deliver(HISTORY, [observation(1, 31, 9)]), (1e9, 1e9))
    assert collect_sorted_rows(harness.catch_up().result()) == [
        (1001, day(0), day(62), 3, 9),
        (1001, day(94), day(94), 1, 3),
    ]


def test_late_arriving_row_updates_alert(one_loan):
    harness = one_loan(DefaultAlerts)
    harness.deliver(HISTORY, [observation(1, 20, 20), observation(1, 61, 61)])
    assert collect_sorted_rows(harness.catch_up().result()) == [
        (1, 1001, "fpd", FIRST_DUE_DATE, day(20), 20)
    ]
    harness.deliver(HISTORY, [observation(1, 2, 2), observation(1, -1, 1)])
    assert collect_sorted_rows(harness.catch_up().result()) == [
        (1, 1001, "fpd", FIRST_DUE_DATE, day(2), 2)
    ]


@pytest.mark.parametrize(
    ("job_type", "due"), [(DefaultAlerts, "due_date"), (NeverPayWatch, "first_due")]
)
def test_restart_loads_new_loans_and_preserves_existing_due_dates(
    one_loan, tmp_path, job_type, due
):
    harness = one_loan(job_type)
    harness.deliver(HISTORY, [observation(1, 5, 5)])
    harness.catch_up()
    restated_loans = [Loan(1, (0, 0), "", reported_due=day(25)), Loan(2, (0, 0), "")]
    write_inputs(tmp_path / "inputs", loan_tables(restated_loans))
    harness.deliver(HISTORY, [observation(1, 28, 3), observation(2, 28, 28)])
    assert collect_sorted_rows(harness.catch_up().result().select("loan_id", due)) == [
        (1, FIRST_DUE_DATE),
        (2, FIRST_DUE_DATE),
    ]


@pytest.mark.parametrize("job_type", [DefaultAlerts, NeverPayWatch])
def test_early_arriving_observation_is_applied_once_its_loan_is_loaded(
    one_loan, tmp_path, job_type
):
    harness = one_loan(job_type)
    harness.deliver(HISTORY, [observation(2, 5, 5)])
    assert harness.catch_up().result().isEmpty()
    write_inputs(tmp_path / "inputs", loan_tables([Loan(2, (0, 0), "")]))
    [row] = collect_sorted_rows(harness.catch_up().result())
    assert row[0] == 2 and day(5) in row


def test_running_job_loads_new_loans(one_loan, tmp_path):
    harness = one_loan(DefaultAlerts)
    harness.deliver(HISTORY, [observation(2, 5, 5)])
    job = harness.new_job()
    query = job.start(str(harness.landing), every="1 second")
    try:
        query.processAllAvailable()
        write_inputs(tmp_path / "inputs", loan_tables([Loan(2, (0, 0), "")]))
        harness.deliver(HISTORY, [observation(1, 0, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (2, 1002, "fpd", FIRST_DUE_DATE, day(5), 5)
    ]


@pytest.mark.parametrize("job_type", [HistoryIngest, ArrearsCases, CardConflicts])
def test_single_row_batch_shuffles_and_writes_few_rows(spark, tmp_path, job_type):
    harness = StreamJobHarness(spark, tmp_path, job_type, {})
    loan_ids = range(3000)
    cards = [
        {"snapshot_date": day(1), "loan_id": n, "customer_id": str(1000 + n)}
        for n in loan_ids
    ]
    harness.deliver(CARDS, [to_feed_format(CARDS, card | {"dpd": 0}) for card in cards])
    harness.deliver(HISTORY, [observation(loan_id, 0, 5) for loan_id in loan_ids])
    harness.catch_up()
    harness.deliver(HISTORY, [observation(7, 0, 6)])
    with effort(spark) as metrics:
        result = collect_sorted_rows(harness.catch_up().result())
    assert 0 < metrics.written <= 3 and metrics.shuffled < 50
    assert len(result) >= len(loan_ids) and [row[-1] for row in result].count(6) == 1


def test_late_arriving_row_updates_flag_without_overwriting_latest_observation(
    one_loan,
):
    harness = one_loan(NeverPayWatch)
    for row in (observation(1, 10, 0), observation(1, 3, 3)):
        harness.deliver(HISTORY, [row])
        job = harness.catch_up()
    changes_df = job.changes(0).union(job.changes(1))
    assert collect_sorted_rows(
        changes_df.select("batch", "last_obs_date", "latest_dpd", "never_pay")
    ) == [
        (0, day(10), 0, "No"),
        (1, day(10), 0, "Si"),
    ]


@pytest.mark.parametrize("order", [(CARDS, HISTORY), (HISTORY, CARDS)])
def test_conflict_across_year_boundary_is_detected_in_either_arrival_order(
    one_loan, order
):
    snapshot = {
        "snapshot_date": date(2024, 1, 2),
        "loan_id": 1,
        "customer_id": "10á01",
        "dpd": 0,
    }
    rows_by_source = {
        CARDS: [to_feed_format(CARDS, snapshot)],
        HISTORY: [observation(1, 0, 4, obs_date=date(2023, 12, n)) for n in (29, 30)],
    }
    harness = one_loan(CardConflicts)
    for source in order:
        harness.deliver(source, rows_by_source[source])
        job = harness.catch_up()
    assert collect_sorted_rows(job.result()) == [
        (1, 1001, date(2024, 1, 2), 0, date(2023, 12, 30), 4)
    ]


def test_job_stays_active_with_processing_time_trigger(one_loan):
    harness = one_loan(HistoryIngest)
    job = harness.new_job()
    query = job.start(str(harness.landing), every="1 second")
    try:
        harness.deliver(HISTORY, [observation(1, 0, 0)])
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()


def test_replay_raises_if_job_already_exists_in_warehouse(one_loan):
    harness = one_loan(LateWindows)
    harness.new_job().replay(loads=1)
    with pytest.raises(FileExistsError):
        harness.new_job().replay()
