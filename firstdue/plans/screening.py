"""Defines the DAG of stages that make up a screening run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.operators import (
    first_payment,
    history,
    mart,
    never_pay,
    portfolio,
    second_payment,
)
from firstdue.operators.rows import union_all
from firstdue.operators.skew import HotKeys, sample_keys
from firstdue.session import run_concurrently
from firstdue.sources.inputs import Inputs
from firstdue.sources.schemas import CARDS, FINANCE, HISTORY, RETAIL
from firstdue.sources.scratch import materialize, scratch_scope

Stage = DataFrame | HotKeys | list[HotKeys]
Builder = Callable[["Screening"], Stage]


def stage(build: Builder) -> property:
    """Wrap a stage builder method as a thread-safe cached property."""
    return property(lambda run: run._stage(build), doc=build.__doc__)


class Screening:
    """The stages of one run as DataFrames, each built on first access.

    Stages are lazy plans unless `share` marks them for reuse by multiple consumers. Accessing a
    stage materializes its shared dependencies and computes a few statistics used to plan its joins.
    """

    def __init__(self, inputs: Inputs, config: ScreeningConfig) -> None:
        self.inputs = inputs
        self.config = config
        self._plans: dict[str, Stage] = {}
        self._computed: dict[str, DataFrame] = {}
        self._shared: set[str] = set()
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def share(self, *names: str) -> Self:
        """Mark stages to be materialized once, in the shared directory, on first access."""
        unknown = [name for name in names if not hasattr(type(self), name)]
        if unknown:
            raise ValueError(f"not stages of a run: {', '.join(unknown)}")
        self._shared.update(names)
        return self

    def stages(self, *names: str) -> list[Stage]:
        """Return the named stages, computing their dependencies concurrently."""
        return run_concurrently(
            self.inputs.spark, *(partial(getattr, self, name) for name in names)
        )

    @contextmanager
    def _releasing_all_but(self, retained_stages: Collection[str]) -> Iterator[None]:
        """Release non-retained stages materialized in the block and discard its plans on exit."""
        saved_plans = dict(self._plans)
        retained = {*self._computed, *retained_stages}
        try:
            with scratch_scope():
                yield
        finally:
            self._plans = saved_plans
            self._computed = {
                name: df for name, df in self._computed.items() if name in retained
            }

    def _stage(self, build: Builder) -> Stage:
        name = build.__name__
        with self._locks[name]:
            if name not in self._computed and self._is_kept(name):
                self._computed[name] = self._compute(name, build)
            if name in self._computed:
                return self._computed[name]
            if name not in self._plans:
                self._plans[name] = build(self)
            return self._plans[name]

    def _is_kept(self, name: str) -> bool:
        return name in self._shared

    def _compute(self, name: str, build: Builder) -> DataFrame:
        return materialize(self._plans[name] if name in self._plans else build(self))

    @stage
    def close_calendar(self) -> DataFrame:
        """The close dates covered by the run."""
        return portfolio.close_calendar(self.inputs.calendar, self.config)

    @stage
    def product_mapping(self) -> DataFrame:
        """The product aliases applied by the run."""
        return portfolio.product_mapping(self.inputs.spark, self.config)

    @stage
    def conform_finance(self) -> DataFrame:
        """Consumer-finance snapshots on close dates."""
        return self._conform(self.inputs.finance, FINANCE)

    @stage
    def conform_cards(self) -> DataFrame:
        """Card snapshots on close dates."""
        return self._conform(self.inputs.cards, CARDS)

    @stage
    def conform_retail(self) -> DataFrame:
        """Snapshots of all other loans on close dates."""
        return self._conform(self.inputs.retail, RETAIL)

    def _conform(self, df: DataFrame, feed: str) -> DataFrame:
        return portfolio.conform_feed(df, feed, self.close_calendar, self.config)

    @stage
    def portfolio_union(self) -> DataFrame:
        """The union of snapshots from all three feeds."""
        return union_all(
            [self.conform_finance, self.conform_cards, self.conform_retail]
        )

    @stage
    def raw_history(self) -> DataFrame:
        """The raw history, optionally filtered to rows known as of the run date."""
        df = self.inputs.history
        is_known = history.is_known_as_of(self.config.as_of)
        return df.filter(is_known) if self.config.known_history_only else df

    @stage
    def conform_history(self) -> DataFrame:
        """The history with normalized IDs and labels."""
        return history.conform_history(self.raw_history, self.config)

    @stage
    def daily_dpd(self) -> DataFrame:
        """One days-past-due value per holding and observation date."""
        return history.daily_dpd(self.conform_history)

    @stage
    def late_days(self) -> DataFrame:
        """The dates on which a holding was past due."""
        return history.late_days(self.conform_history)

    @stage
    def infer_first_due(self) -> DataFrame:
        """First due dates inferred from the history."""
        return history.infer_first_due(self.raw_history, self.config)

    @stage
    def hot_keys(self) -> list[HotKeys]:
        """Hot loan, holding and customer keys, detected from one sample of all raw rows' IDs."""
        sample = union_all(
            sample_keys(self.inputs.scan(source).select(HOLDING_KEYS)).withColumn(
                "customer_id", portfolio.customer_id(source, self.config)
            )
            for source in (*portfolio.FEEDS, HISTORY)
        )
        return HotKeys.find_each(sample, [["loan_id"], HOLDING_KEYS, ["customer_id"]])

    @stage
    def hot_loans(self) -> HotKeys:
        """Skewed loan keys that require salting in joins."""
        return self.hot_keys[0]

    @stage
    def hot_holdings(self) -> HotKeys:
        """Skewed holding keys that require salting in joins."""
        return self.hot_keys[1]

    @stage
    def hot_customers(self) -> HotKeys:
        """Skewed customer keys that require salting in joins."""
        return self.hot_keys[2]

    @stage
    def portfolio_build(self) -> DataFrame:
        """All snapshots with their effective first due date."""
        hot_keys, snapshots = self.stages("hot_holdings", "portfolio_union")
        return portfolio.resolve_first_due(
            snapshots, self.infer_first_due, self.config, hot_keys
        )

    @stage
    def fpd_at_close(self) -> DataFrame:
        """The snapshots from each loan's first due month."""
        return first_payment.fpd_at_close(self.portfolio_build)

    @stage
    def fpd_evidence(self) -> DataFrame:
        """Holdings that were past due in a first payment window."""
        late_days, at_close, hot_loans = self.stages(
            "late_days", "fpd_at_close", "hot_loans"
        )
        return first_payment.fpd_evidence(late_days, at_close, self.config, hot_loans)

    @stage
    def fpd_result(self) -> DataFrame:
        """The first payment default (FPD) flag for each holding."""
        if not self._is_kept("portfolio_build"):
            self.share("fpd_at_close")
        return first_payment.fpd_result(*self.stages("fpd_at_close", "fpd_evidence"))

    @stage
    def spd_candidates(self) -> DataFrame:
        """The snapshots eligible for the second payment default (SPD) check."""
        if not self.config.spd_excludes_fpd:
            return second_payment.spd_candidates(self.fpd_at_close)
        self.share("fpd_at_close")
        candidates = second_payment.spd_candidates(self.fpd_at_close)
        return second_payment.exclude_fpd_holdings(
            candidates, self.fpd_result, self.hot_holdings
        )

    @stage
    def spd_evidence(self) -> DataFrame:
        """Holdings that were past due in a second payment window."""
        return second_payment.spd_evidence(
            self.late_days, self.spd_candidates, self.config
        )

    @stage
    def spd_result(self) -> DataFrame:
        """The SPD flag for each candidate."""
        self.share("spd_candidates")
        return second_payment.spd_result(
            self.spd_candidates, self.spd_evidence, self.hot_holdings
        )

    @stage
    def fpd_spd(self) -> DataFrame:
        """The joined FPD and SPD flags."""
        return mart.fpd_spd(self.fpd_result, self.spd_result, self.hot_holdings)

    @stage
    def history_marks(self) -> DataFrame:
        """The latest observations for each holding."""
        return history.history_marks(self.raw_history, self.config, raw=True)

    @stage
    def last_observation(self) -> DataFrame:
        """The latest observation date per holding and product."""
        return history.last_observation(self.history_marks)

    @stage
    def last_day_rows(self) -> DataFrame:
        """The history rows on the latest observation date per holding and product."""
        self.share("history_marks")
        return history.last_day_rows(
            self.raw_history, self.last_observation, self.config, self.hot_holdings
        )

    @stage
    def latest_state(self) -> DataFrame:
        """Every snapshot joined with its holding's latest observations."""
        join_inputs = self.share("last_day_rows").stages(
            "portfolio_build", "last_day_rows"
        )
        return never_pay.latest_state(*join_inputs, self.hot_holdings)

    @stage
    def history_summary(self) -> DataFrame:
        """The history aggregated to one row per holding."""
        self.share("history_marks")
        return history.history_summary(
            self.conform_history, self.history_marks, self.config, self.hot_holdings
        )

    @stage
    def loan_standing(self) -> DataFrame:
        """Each holding's latest snapshot, latest observation and payment evidence."""
        snapshots, summary = self.stages("portfolio_build", "history_summary")
        return never_pay.loan_standing(snapshots, summary, self.config)

    @stage
    def payment_evidence(self) -> DataFrame:
        """Whether each holding has evidence of payment."""
        return never_pay.payment_evidence(self.never_pay_result)

    @stage
    def never_pay_flag(self) -> DataFrame:
        """The never-pay flag for every snapshot."""
        self.share("portfolio_build", "history_marks")
        join_inputs = self.stages(
            "portfolio_build", "last_day_rows", "payment_evidence"
        )
        return never_pay.never_pay_flag(*join_inputs, self.config, self.hot_holdings)

    @stage
    def never_pay_result(self) -> DataFrame:
        """The never-pay flag and risk class for each holding."""
        return never_pay.never_pay_result(self.loan_standing, self.config)

    @stage
    def default_mart(self) -> DataFrame:
        """The FPD, SPD and never-pay flags and the risk class for each holding."""
        self.share("portfolio_build", "late_days")
        signals = self.stages("fpd_result", "spd_evidence", "never_pay_result")
        return mart.default_mart(*signals, self.config)
