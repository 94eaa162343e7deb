"""Cleaning and aggregation of the delinquency history for each rule.

The history is by far the largest input. Every step that shrinks it substantially starts map-side,
so only the reduced data is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null, evaluate_once
from firstdue.functions.ids import clean_id, parse_id
from firstdue.functions.labels import normalize_product, normalize_label
from firstdue.functions.sightings import (
    pack_observation,
    unpack_observation_date,
    unpack_observation_dpd,
)
from firstdue.operators.portfolio import opened_in_scope
from firstdue.operators.prefilter import mark_bloom_filter_matches, possible_matches
from firstdue.operators.sizing import repartition_by_size
from firstdue.operators.skew import HotKeys, skew_aware_join

OBSERVATION_KEYS = [*HOLDING_KEYS, "obs_date"]


def is_known_as_of(day: date) -> Column:
    """Return whether a row had been observed and loaded by the end of `day`.

    Rows with a null `loaded_at` are treated as already loaded.
    """
    loaded_at = F.col("loaded_at")
    return (F.col("obs_date") <= day) & (
        loaded_at.isNull() | (loaded_at.cast("date") <= day)
    )


def conform_history(
    raw_history: DataFrame, config: ScreeningConfig, *passthrough_columns: str
) -> DataFrame:
    """Clean the customer id, product and status of every history row, batch or streaming.

    Any `passthrough_columns` are appended unchanged.
    """
    customer_id, product, status = _clean_string_columns(config)
    return raw_history.select(
        "obs_date",
        "loan_id",
        customer_id,
        product,
        "obs_dpd",
        "next_due",
        "opened_date",
        status,
        "loaded_at",
        *passthrough_columns,
    )


def new_customer_id(config: ScreeningConfig) -> Column:
    """Parse `customer_id_new`, cleaning it only if the raw product is exactly the card product."""
    return F.when(
        F.col("product") == config.card_product,
        clean_id("customer_id_new", config.id_noise),
    ).otherwise(parse_id("customer_id_new"))


def infer_first_due(raw_history: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Infer each holding's first due date as its earliest `next_due` in the lookback period.

    Holdings are keyed by the new customer id.
    """
    customer_id = new_customer_id(config)
    return (
        raw_history.filter(
            (F.col("obs_date") >= config.lookback_start) & all_not_null("next_due")
        )
        .select("loan_id", evaluate_once(customer_id).alias("customer_id"), "next_due")
        .groupBy(*HOLDING_KEYS)
        .agg(F.min("next_due").alias("first_due"))
    )


def late_days(history: DataFrame) -> DataFrame:
    """Return one row per holding and past-due date, with that date's minimum positive `obs_dpd`."""
    past_due = history.filter(F.col("obs_dpd") > 0)
    return past_due.groupBy(*OBSERVATION_KEYS).agg(F.min("obs_dpd").alias("obs_dpd"))


def daily_dpd(history: DataFrame) -> DataFrame:
    """Return the maximum days past due per holding and date, flagging conflicting observations.

    The result has at most one row per holding and calendar day, so windows over it are bounded.
    The keys are nearly unique, so rows are repartitioned first: map-side aggregation would hold a
    task's entire input in memory. Any number of duplicates of a key take the space of one row.
    """
    valid_rows = history.filter(all_not_null(*OBSERVATION_KEYS, "obs_dpd"))
    return (
        repartition_by_size(
            valid_rows.select(*OBSERVATION_KEYS, "obs_dpd"), OBSERVATION_KEYS
        )
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.max("obs_dpd").alias("dpd"),
            F.min("obs_dpd").alias("min_dpd"),
            F.count("*").alias("row_count"),
        )
        .withColumn("conflict", F.col("dpd") != F.col("min_dpd"))
    )


def history_marks(
    history: DataFrame, config: ScreeningConfig, raw: bool = False
) -> DataFrame:
    """Aggregate the in-scope history to one summary row (a mark) per holding and product.

    A mark holds the `latest` observation with its greatest `loan_status`, the last date with
    exactly 0 days past due (`clear`), and the last date with any other value or null (`unclear`).

    With `raw`, the history is cleaned as in `conform_history`, but only after pre-aggregating on
    the raw strings. Cleaning a row costs about as much as aggregating it.
    """
    mark_columns = _mark_columns()
    pre_aggregated = (
        history.filter(opened_in_scope(config))
        .groupBy(*HOLDING_KEYS, "product", "loan_status")
        .agg(*(F.max(column).alias(name) for name, column in mark_columns.items()))
    )
    if raw:
        pre_aggregated = pre_aggregated.select(
            "loan_id", *_clean_string_columns(config), *mark_columns
        )
    return (
        pre_aggregated.groupBy(*HOLDING_KEYS, "product")
        .agg(
            F.max(F.struct("latest", "loan_status")).alias("state"),
            F.max("clear").alias("clear"),
            F.max("unclear").alias("unclear"),
        )
        .select(*HOLDING_KEYS, "product", "state.*", "clear", "unclear")
    )


def last_observation(marks: DataFrame) -> DataFrame:
    """Return the last observation date for each in-scope holding and product."""
    return marks.select(
        *HOLDING_KEYS,
        "product",
        unpack_observation_date("latest").alias("last_obs_date"),
    )


def last_day_rows(
    raw_history: DataFrame, last_dates: DataFrame, config: ScreeningConfig, hot: HotKeys
) -> DataFrame:
    """Return each holding's observations on its `last_observation` dates, across all products.

    Observations are deduplicated, with the number of matches in `copies`.

    A bitmap of each loan's last dates filters out most other rows before cleaning. Regardless of
    how many pass, each partition emits only its latest date per holding and product. An earlier
    row can matter only if it is out of scope, or falls on the last date of one of the holding's
    previous products. Those few rows are exempt from this pruning.
    """
    join_keys = [*HOLDING_KEYS, "last_obs_date"]
    last_dates = last_dates.filter(all_not_null(*join_keys)).select(join_keys)
    earlier_dates = F.array_remove(
        F.collect_set("last_obs_date"), F.max("last_obs_date")
    ).alias("days")
    prior_product_dates = last_dates.groupBy(*HOLDING_KEYS).agg(earlier_dates)
    prior_product_dates = prior_product_dates.withColumn(
        "last_obs_date", F.explode("days")
    )
    loan_dates = last_dates.select("loan_id", F.col("last_obs_date").alias("obs_date"))
    candidates = (
        conform_history(
            possible_matches(raw_history, loan_dates, loan_dates.columns), config
        )
        .withColumnsRenamed({"obs_date": "last_obs_date", "obs_dpd": "latest_dpd"})
        .filter(all_not_null(*join_keys))
    )
    is_exempt = F.col("may_match") | _is_out_of_scope(config)
    window_keys = {
        "origin": F.spark_partition_id(),
        "pin": F.when(is_exempt, F.col("last_obs_date")),
    }
    recency_window = Window.partitionBy(*HOLDING_KEYS, "product", *window_keys).orderBy(
        F.desc("last_obs_date")
    )
    observations = (
        mark_bloom_filter_matches(candidates, prior_product_dates, join_keys)
        .withColumns(window_keys)
        .withColumn("place", F.rank().over(recency_window))
        .filter(F.col("place") == 1)
        .select(*join_keys, "latest_dpd", "loan_status")
    )
    matches = skew_aware_join(observations, last_dates, join_keys, hot=hot)
    return matches.groupBy(observations.columns).agg(F.count("*").alias("copies"))


def history_summary(
    history: DataFrame, marks: DataFrame, config: ScreeningConfig, hot: HotKeys
) -> DataFrame:
    """Summarize the history into one row per holding for the never pay rule.

    Only in-scope rows determine a holding's last observation date. Out-of-scope rows also count
    up to that date, so they are the only rows that need a join.

    Returns:
        `last_obs_date` and `earliest_last_date`, the latest and earliest of the holding's
        `last_observation` dates; the greatest `latest_dpd` and `loan_status` on `last_obs_date`;
        and its `last_clear_date` and `last_unclear_date`.
    """
    marks = marks.filter(all_not_null(*HOLDING_KEYS, "latest"))
    columns = [
        *HOLDING_KEYS,
        F.struct("latest", "loan_status").alias("state"),
        "clear",
        "unclear",
    ]
    last_date = unpack_observation_date(F.max("latest")).alias("last_day")
    in_scope_marks = marks.select(
        *columns, unpack_observation_date("latest").alias("last_day")
    )
    out_of_scope = history.filter(_is_out_of_scope(config))
    out_of_scope_marks = (
        skew_aware_join(
            out_of_scope,
            marks.groupBy(*HOLDING_KEYS).agg(last_date),
            HOLDING_KEYS,
            hot=hot,
        )
        .filter(F.col("obs_date") <= F.col("last_day"))
        .withColumns(_mark_columns())
        .select(columns)
    )
    last_state = F.max("state")
    return (
        in_scope_marks.unionByName(out_of_scope_marks, allowMissingColumns=True)
        .groupBy(*HOLDING_KEYS)
        .agg(
            F.max("last_day").alias("last_obs_date"),
            F.min("last_day").alias("earliest_last_date"),
            unpack_observation_dpd(last_state["latest"]).alias("latest_dpd"),
            last_state["loan_status"].alias("loan_status"),
            F.max("clear").alias("last_clear_date"),
            F.max("unclear").alias("last_unclear_date"),
        )
    )


def _clean_string_columns(config: ScreeningConfig) -> list[Column]:
    """Return the cleaned customer id, product and status, for use directly in a `select`."""
    return [
        evaluate_once(clean_id("customer_id", config.id_noise)).alias("customer_id"),
        normalize_product("product", config.history_product_folds).alias("product"),
        normalize_label("loan_status").alias("loan_status"),
    ]


def _is_out_of_scope(config: ScreeningConfig) -> Column:
    return F.col("opened_date").isNull() | ~opened_in_scope(config)


def _mark_columns() -> dict[str, Column]:
    """Return the `latest`, `clear` and `unclear` expressions for a single history row."""
    obs_date = F.col("obs_date")
    is_current = F.col("obs_dpd").eqNullSafe(0)
    return {
        "latest": pack_observation(obs_date, "obs_dpd"),
        "clear": F.when(is_current, obs_date),
        "unclear": F.when(~is_current, obs_date),
    }
