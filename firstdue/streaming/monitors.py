"""Streaming jobs that monitor arrears over time, by product and by customer."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstdue.functions.columns import all_not_null
from firstdue.functions.dates import days_since
from firstdue.functions.labels import product_family
from firstdue.functions.measures import ratio
from firstdue.operators.history import conform_history
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import SHUFFLE_PARTITIONS_KEY
from firstdue.sources.partitioned import read_or_empty
from firstdue.sources.upserts import UpsertTable
from firstdue.streaming.job import StreamJob


class LateWindows(StreamJob):
    """Compute each product's past-due share over four-week sliding windows starting every Monday.

    The streaming state has one entry per week and product, so a few partitions suffice at any
    scale. Weekly aggregates are rolled up into windows at write time, so each input row is
    aggregated once rather than once per window.
    """

    name = "late_windows"
    output_mode = "complete"
    spark_settings: ClassVar = {SHUFFLE_PARTITIONS_KEY: "4"}
    WEEKS = 4
    SCHEMA = (
        "window_start date, product string, row_count bigint, past_due_rows bigint, "
        "past_due_share double, max_dpd int"
    )

    def transform(self, history: DataFrame) -> DataFrame:
        card = self.config.card_product
        product = product_family("product", {card: card, **self.config.product_aliases})
        return (
            history.filter(all_not_null("obs_date", "obs_dpd"))
            .groupBy(
                F.trunc("obs_date", "week").alias("week"), product.alias("product")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("obs_dpd") > 0).alias("past_due_rows"),
                F.max("obs_dpd").alias("max_dpd"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = F.array(
            *(F.date_sub("week", 7 * offset) for offset in range(self.WEEKS))
        )
        windows = (
            batch_df.withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "product")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("past_due_rows").alias("past_due_rows"),
                ratio(F.sum("past_due_rows"), F.sum("row_count")).alias(
                    "past_due_share"
                ),
                F.max("max_dpd").alias("max_dpd"),
            )
        )
        windows.write.parquet(self.folder.path("current"), mode="overwrite")

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.SCHEMA, self.folder.path("current"))


class ArrearsCases(StreamJob):
    """Sessionize each customer's past-due observations, across all loans, into arrears cases.

    Each micro-batch writes only the cases built from its own rows. These are merged with the same
    customers' existing cases on read or compaction. Rows are pre-aggregated by day to limit skew,
    so even the largest customer sends a task at most one row per calendar day.
    """

    name = "arrears_cases"
    LONGEST_GAP_DAYS = 31
    PARTITIONS = 16
    SCHEMA = "customer_id bigint, start_date date, end_date date, row_count bigint, max_dpd int"

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)
        self.cases = UpsertTable(
            self.spark,
            self.folder.path("cases"),
            self.SCHEMA,
            keys=["customer_id"],
            partition=F.pmod(F.hash("customer_id"), F.lit(self.PARTITIONS)),
            combine=self._join_cases,
        )

    def transform(self, history: DataFrame) -> DataFrame:
        is_past_due = (F.col("obs_dpd") > 0) & all_not_null("customer_id", "obs_date")
        past_due_df = conform_history(history, self.config).filter(is_past_due)
        return past_due_df.select("customer_id", "obs_date", "obs_dpd")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(
            "customer_id", F.col("obs_date").alias("start_date")
        ).agg(F.count("*").alias("row_count"), F.max("obs_dpd").alias("max_dpd"))
        cases = self._join_cases(daily_df.withColumn("end_date", F.col("start_date")))
        self.cases.upsert(cases, batch_id)

    def result(self) -> DataFrame:
        return self.cases.read()

    def _join_cases(self, cases: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("start_date")
        prior_end = F.max("end_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            cases.withColumn(
                "opens", days_since("start_date", prior_end) > self.LONGEST_GAP_DAYS
            )
            .withColumn("case", F.count_if("opens").over(window))
            .groupBy("customer_id", "case")
            .agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
                F.sum("row_count").alias("row_count"),
                F.max("max_dpd").alias("max_dpd"),
            )
            .drop("case")
        )
