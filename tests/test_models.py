"""Test the models on held-out loans, against simple baselines, and on edge cases."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstdue import Options
from firstdue.models import queries
from firstdue.models.backtest import score_bands
from firstdue.models.default_scores import FPD_MODEL, fpd_examples, score_newer_loans
from firstdue.models.segments import PERIOD_COLUMNS, repayment_segments
from firstdue.sources.schemas import RETAIL
from tests.support.inputs import write_inputs
from tests.support.loans import CONFIG, Loan, day, loan_tables
from tests.support.results import (
    assert_tables_equal,
    expected_result,
    collect_sorted_rows,
)

CUTOFF = date(2025, 1, 1)
FPD_SCHEMA = (
    "loan_id bigint, customer_id bigint, product string, amount decimal(18,2), "
    "opened_date date, first_due date, fpd string"
)


def roc_auc(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def mean_squared_error(labels, scores):
    return ((labels - scores) ** 2).mean()


def within_cluster_sum_of_squares(profiles, cluster_ids):
    return (
        ((profiles - profiles.groupby(cluster_ids).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def assert_good_segments(result):
    profiles = result[PERIOD_COLUMNS]
    centroids = profiles.groupby(result.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result.segment)
    ]
    assert list(centroids.index) == list(
        range(1, min(5, len(profiles.drop_duplicates())) + 1)
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert result.groupby(PERIOD_COLUMNS).segment.nunique().max() == 1
    assert within_cluster_sum_of_squares(
        profiles, result.segment
    ) <= within_cluster_sum_of_squares(profiles, (profiles > 0).sum(axis=1))


def test_fpd_score_beats_segment_rates_on_held_out_loans(spark, large):
    loans = expected_result("fpd_examples", large).to_pandas()
    training = loans[loans.first_due < CUTOFF]
    scored = queries.fpd_score(spark, large).toPandas().merge(loans, validate="1:1")
    segment_rates = scored.segment.map(training.groupby("segment").label.mean())
    baseline = segment_rates.fillna(training.label.mean())
    assert (
        len(scored) == len(loans) - len(training) and scored.score.between(0, 1).all()
    )
    assert roc_auc(scored.label, scored.score) > roc_auc(scored.label, baseline)
    assert mean_squared_error(scored.label, scored.score) < mean_squared_error(
        scored.label, baseline
    )


def test_never_pay_score_beats_early_arrears_on_held_out_loans(spark, large):
    loans = expected_result("never_pay_examples", large).to_pandas()
    base_rate = loans[loans.first_due < CUTOFF].label.mean()
    scored = queries.never_pay_score(spark, large).toPandas()
    assert roc_auc(scored.label, scored.score) > roc_auc(scored.label, scored.early_dpd)
    assert mean_squared_error(scored.label, scored.score) < mean_squared_error(
        scored.label, base_rate
    )


def test_never_pay_score_covers_exactly_the_held_out_defaulters(spark, tangled):
    examples_df = spark.createDataFrame(expected_result("never_pay_examples", tangled))
    holdout_df = examples_df.where(F.col("first_due") >= CUTOFF).drop("first_due")
    scored_df = queries.never_pay_score(spark, tangled)
    assert_tables_equal(
        scored_df.where(F.col("score").between(0, 1)).drop("score"), holdout_df
    )


@pytest.mark.parametrize("outcomes", [[], ["No"] * 9, ["Si"] * 9, ["Si", "No", "No"]])
def test_edge_case_loans_are_scored_without_label_leakage(spark, tmp_path, outcomes):
    rows = [
        (0, n, "A", Decimal(100), day(-30), day(0), fpd)
        for n, fpd in enumerate(outcomes)
    ]
    loan_terms = [(None, None, 0), ("NEW", Decimal(0), -400), ("A", Decimal(-5), 9000)]
    for loan_id, (product, amount, wait_days) in enumerate(loan_terms, 1):
        opened_date = CUTOFF - timedelta(wait_days)
        for customer_id, fpd in enumerate(["Si", "No"]):
            rows.append(
                (loan_id, customer_id, product, amount, opened_date, CUTOFF, fpd)
            )
    examples_df = fpd_examples(spark.createDataFrame(rows, FPD_SCHEMA))
    scored = score_newer_loans(
        FPD_MODEL, examples_df, CUTOFF, str(tmp_path / "model")
    ).toPandas()
    assert len(scored) == 6 and scored.score.between(0, 1, inclusive="neither").all()
    assert (scored.groupby("loan_id").score.nunique() == 1).all()


def test_fpd_model_learns_xor_feature_interaction(spark, tmp_path):
    rng, rows = random.Random(1), []
    for loan_id in range(4000):
        amount = rng.randrange(5000)
        wait_days = rng.randrange(20, 60)
        first_due = rng.choice([day(0), CUTOFF])
        fpd = "Si" if (amount > 2500) != (wait_days > 40) else "No"
        rows.append(
            (
                loan_id,
                1,
                "A",
                Decimal(amount),
                first_due - timedelta(wait_days),
                first_due,
                fpd,
            )
        )
    examples_df = fpd_examples(spark.createDataFrame(rows, FPD_SCHEMA))
    scored = score_newer_loans(
        FPD_MODEL, examples_df, CUTOFF, str(tmp_path / "model")
    ).toPandas()
    assert (scored.label - scored.score).abs().max() < 0.1


def test_backtest_assigns_tied_scores_to_same_band(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.2), (0, 0.1)]
    bands_df = score_bands(
        spark.createDataFrame(rows, "label int, score double"), bands=3
    )
    assert collect_sorted_rows(bands_df) == [
        pytest.approx((1, 4, 2, 0.5, 0.6, 0.5, 1.5)),
        pytest.approx((3, 2, 0, 0.1, 0.15, 0.0, 0.0)),
    ]


@pytest.mark.parametrize("inputs", ["sample", "tangled"])
def test_segments_converge_and_beat_late_period_count_baseline(request, spark, inputs):
    data_dir = request.getfixturevalue(inputs)
    result_df = queries.repayment_segments(spark, data_dir)
    assert_tables_equal(
        result_df.drop("segment"), expected_result("repayment_profiles", data_dir)
    )
    assert_good_segments(result_df.toPandas())


@pytest.mark.parametrize(
    "levels", [[0], [5, 6], [1, 2, 3, 4, 5], [1, 1, 1, 2, 3, 60, 61, 120]]
)
def test_segments_converge_from_single_initial_cluster(spark, levels):
    schema = ", ".join(f"{name} int" for name in PERIOD_COLUMNS)
    profiles_df = spark.createDataFrame([(level,) * 4 for level in levels], schema)
    assert_good_segments(repayment_segments(profiles_df).toPandas())


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng = random.Random(1)
    loans = [
        Loan(n, (0, 0), "", reported_due=day(rng.randrange(-10, 10)))
        for n in range(1, 900)
    ]
    loans += [Loan(900, (0, 0), "", reported_due=day(500))]
    loans += [Loan(901, (0, 0), "", customer=str(n)) for n in range(12)]
    loans += [Loan(n, (0, 0), "", customer="77") for n in range(902, 908)]
    loans += [Loan(908, (0, 0), "", customer="?", reported_due=date(1900, 1, 1))]
    tables = loan_tables(loans)
    amounts = {loan.loan_id: Decimal(rng.randrange(800, 3000)) for loan in loans}
    amounts |= {1: Decimal(2_000_000), 908: None}
    tables[RETAIL] = [
        {**row, "amount": amounts[row["loan_id"]]} for row in tables[RETAIL]
    ]
    ranked_df = queries.origination_anomalies(
        spark, write_inputs(tmp_path, tables), Options(CONFIG)
    )
    assert ranked_df.count() == 908
    assert collect_sorted_rows(
        ranked_df.where("rank <= 9").select("loan_id", "main_reason")
    ) == [
        (1, "amount"),
        (900, "wait_days"),
        (901, "holders"),
        *((loan_id, "recent_loans") for loan_id in range(902, 908)),
    ]
    assert collect_sorted_rows(
        ranked_df.where("loan_id = 908").select("score", "main_reason")
    ) == [(0.0, None)]
