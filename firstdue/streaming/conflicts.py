"""Streaming reconciliation of the card feed against the delinquency history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.operators.history import OBSERVATION_KEYS, conform_history
from firstdue.operators.portfolio import normalize_feed
from firstdue.operators.prefilter import possible_matches
from firstdue.operators.rows import union_all
from firstdue.operators.windows import window_join
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import run_concurrently
from firstdue.sources.partitioned import MonthlyTable, collect_distinct_dates
from firstdue.sources.schemas import CARDS, HISTORY
from firstdue.sources.scratch import ScratchFolder
from firstdue.streaming.job import StreamJob

LOOKBACK_DAYS = 3

_SNAPSHOT_COLUMNS = [*HOLDING_KEYS, "snapshot_date", "dpd"]
_OBSERVATION_COLUMNS = [*OBSERVATION_KEYS, "obs_dpd"]


def card_conflicts(snapshots: DataFrame, observations: DataFrame) -> DataFrame:
    """Return distinct snapshot-observation pairs where exactly one side is delinquent.

    Observations match from `LOOKBACK_DAYS` days before the snapshot through the snapshot date.
    """
    windows = snapshots.withColumn("since", F.date_sub("snapshot_date", LOOKBACK_DAYS))
    return (
        window_join(observations, windows, HOLDING_KEYS, "since", LOOKBACK_DAYS)
        .filter((F.col("dpd") > 0) != (F.col("obs_dpd") > 0))
        .select(*_SNAPSHOT_COLUMNS, "obs_date", "obs_dpd")
        .distinct()
    )


def _filter_conflict_candidates(
    df: DataFrame, dpd_col: str, other_df: DataFrame, other_dpd_col: str
) -> DataFrame:
    """Prefilter `df` to rows whose holding has the opposite delinquency status in `other_df`.

    The result may include a few false positives.
    """
    probe_df = df.withColumn("_late", F.col(dpd_col) > 0)
    build_df = other_df.withColumn("_late", F.col(other_dpd_col) <= 0)
    return possible_matches(probe_df, build_df, [*HOLDING_KEYS, "_late"]).drop("_late")


class CardConflicts(StreamJob):
    """Incrementally maintains `card_conflicts` for two streams with unbounded lag on either side.

    Each micro-batch stores the distinct rows from both streams and joins them to the other side's
    stored rows for nearby dates. Only rows whose holding has the opposite delinquency status on
    the other side are shuffled. Conflicts form an append-only set and only new ones are inserted,
    so duplicate input rows across batches do not affect the result.
    """

    name = "card_conflicts"
    sources = (CARDS, HISTORY)

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)

        def build_table(name: str, date_col: str, *columns: str) -> MonthlyTable:
            schema = ", ".join(["loan_id bigint, customer_id bigint", *columns])
            return MonthlyTable(self.spark, self.folder.path(name), schema, date_col)

        snapshot_ddl = "snapshot_date date, dpd int"
        observation_ddl = "obs_date date, obs_dpd int"
        self.snapshots = build_table("snapshots", "snapshot_date", snapshot_ddl)
        self.observations = build_table("observations", "obs_date", observation_ddl)
        self.conflicts = build_table(
            "conflicts", "snapshot_date", snapshot_ddl, observation_ddl
        )

    def transform(self, cards: DataFrame, history: DataFrame) -> DataFrame:
        snapshots = normalize_feed(cards, CARDS, self.config).select(_SNAPSHOT_COLUMNS)
        observations = conform_history(history, self.config).select(
            _OBSERVATION_COLUMNS
        )
        return snapshots.unionByName(observations, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def select_non_null(columns: list[str]) -> DataFrame:
            return batch_df.select(columns).filter(all_not_null(*columns))

        snapshots = select_non_null(_SNAPSHOT_COLUMNS)
        observations = select_non_null(_OBSERVATION_COLUMNS)
        lookback_dates, lookahead_dates, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(
                batch_df, "snapshot_date", before=LOOKBACK_DAYS
            ),
            lambda: collect_distinct_dates(batch_df, "obs_date", after=LOOKBACK_DAYS),
            lambda: self.snapshots.append_distinct(snapshots),
        )
        # List observation files before appending this batch's observations. Those are matched
        # against the stored snapshots, which already include this batch's snapshots.
        stored_obs = _filter_conflict_candidates(
            self.observations.read(lookback_dates), "obs_dpd", snapshots, "dpd"
        )
        stored_snapshots = _filter_conflict_candidates(
            self.snapshots.read(lookahead_dates), "dpd", observations, "obs_dpd"
        )
        new_snapshots = _filter_conflict_candidates(
            snapshots, "dpd", stored_obs, "obs_dpd"
        )
        new_obs = _filter_conflict_candidates(
            observations, "obs_dpd", stored_snapshots, "dpd"
        )
        conflict_dfs = [
            card_conflicts(snapshot_df, obs_df.distinct())
            for snapshot_df, obs_df in (
                (new_snapshots, stored_obs),
                (stored_snapshots, new_obs),
            )
        ]
        with ScratchFolder(self.spark) as scratch:
            batch_conflicts, _ = run_concurrently(
                self.spark,
                lambda: scratch.store(union_all(conflict_dfs)),
                lambda: self.observations.append_distinct(observations),
            )
            self.conflicts.add_missing(batch_conflicts)

    def result(self) -> DataFrame:
        return self.conflicts.read()
