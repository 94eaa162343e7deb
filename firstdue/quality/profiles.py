"""Data profiles of raw values, their normalized forms, and load latency.

Each profile aggregates by distinct raw value first, so that each value is parsed only once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import all_not_null
from firstdue.functions.dates import conform_date, days_since, month_start
from firstdue.functions.ids import clean_id, parse_id
from firstdue.functions.labels import normalize_product, normalize_label, product_family
from firstdue.operators.rows import union_with_label


def profile_customer_ids(
    sources: Mapping[str, DataFrame], config: ScreeningConfig
) -> DataFrame:
    """Return each source's distinct raw customer IDs, parsed with and without noise removal."""
    ids = {name: df.select("customer_id") for name, df in sources.items()}
    return _count_by_value(
        union_with_label(ids, "source").toDF("source", "raw_id")
    ).select(
        "source",
        "raw_id",
        parse_id("raw_id").alias("plain_id"),
        clean_id("raw_id", config.id_noise).alias("cleaned_id"),
        "row_count",
    )


def profile_product_names(retail: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Return distinct raw retail product names with their normalized label and family, if any."""
    return _count_by_value(retail.select(F.col("product").alias("raw_product"))).select(
        "raw_product",
        normalize_label("raw_product").alias("label"),
        product_family("raw_product", config.product_aliases).alias("family"),
        "row_count",
    )


def history_labels(raw_history: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Return the history's distinct raw product and status values with their normalized labels."""
    unpivoted = raw_history.unpivot(
        [], ["product", "loan_status"], "column_name", "raw_text"
    )
    label = F.when(
        F.col("column_name") == "product",
        normalize_product("raw_text", config.history_product_folds),
    ).otherwise(normalize_label("raw_text"))
    return _count_by_value(unpivoted).select(
        "column_name", "raw_text", label.alias("label"), "row_count"
    )


def late_load_profile(raw_history: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Count late-arriving rows per observation month and compute exact percentiles of their lag.

    Percentiles are derived from a histogram of lag in whole days to avoid sorting a month's rows.
    """
    lag = days_since(conform_date("loaded_at"), "obs_date")
    histogram = _count_by_value(
        raw_history.filter(all_not_null("obs_date", "loaded_at")).select(
            month_start("obs_date").alias("month_start"), lag.alias("lag")
        )
    ).withColumn(
        "late", F.when(F.col("lag") > on_time_days, F.col("row_count")).otherwise(0)
    )
    month_window = Window.partitionBy("month_start")

    def late_lag_percentile(percentile: int) -> Column:
        reaches_percentile = (
            F.col("late_so_far") * 100 >= F.col("late_in_month") * percentile
        )
        return F.min(F.when((F.col("late") > 0) & reaches_percentile, F.col("lag")))

    return (
        histogram.withColumn(
            "late_so_far", F.sum("late").over(month_window.orderBy("lag"))
        )
        .withColumn("late_in_month", F.sum("late").over(month_window))
        .groupBy("month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late").alias("late_rows"),
            late_lag_percentile(50).alias("median_lag"),
            late_lag_percentile(95).alias("p95_lag"),
            late_lag_percentile(100).alias("max_lag"),
        )
    )


def _count_by_value(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("row_count"))
