"""Streaming ingestion of history files into a deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstdue.functions.columns import all_not_null
from firstdue.operators.history import OBSERVATION_KEYS, conform_history
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import run_concurrently
from firstdue.sources import files
from firstdue.sources.partitioned import MonthlyTable
from firstdue.streaming.job import StreamJob


class HistoryIngest(StreamJob):
    """Stores each distinct observation once, regardless of duplicate or late delivery.

    A correction with a different days-past-due value is stored as a separate observation. Rows
    with a null in any key column are written to the `rejects` directory.
    """

    name = "history_ingest"

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)
        self.rejects = self.folder.path("rejects")
        self.observations = MonthlyTable(
            self.spark,
            self.folder.path("observations"),
            "loan_id bigint, customer_id bigint, obs_date date, obs_dpd int",
            day="obs_date",
        )

    def transform(self, history: DataFrame) -> DataFrame:
        return conform_history(history, self.config)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = all_not_null(*OBSERVATION_KEYS)
        valid_df = batch_df.filter(has_key).select(*OBSERVATION_KEYS, "obs_dpd")
        rejects_path = files.join(self.rejects, f"batch={batch_id}")
        run_concurrently(
            self.spark,
            lambda: batch_df.filter(~has_key).write.parquet(
                rejects_path, mode="overwrite"
            ),
            lambda: self.observations.add_missing(valid_df),
        )

    def result(self) -> DataFrame:
        return self.observations.read()
