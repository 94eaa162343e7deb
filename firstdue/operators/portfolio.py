"""Build a conformed portfolio at the reporting close dates from three feeds with different schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.dates import conform_date, due_date_offset, parse_yyyymmdd
from firstdue.functions.ids import clean_id, parse_id
from firstdue.functions.labels import product_family
from firstdue.operators.skew import HotKeys, skew_aware_join
from firstdue.sources.schemas import CARDS, FINANCE, RETAIL

FEEDS = (FINANCE, CARDS, RETAIL)


def close_calendar(calendar: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Return the distinct close dates from the first close through the run date."""
    is_close = F.col("flag").isin(*config.close_flags)
    in_range = F.col("close_date").between(config.first_close, config.as_of)
    return calendar.filter(is_close & in_range).select("close_date").distinct()


def product_mapping(spark: SparkSession, config: ScreeningConfig) -> DataFrame:
    """Return the configured product aliases as a DataFrame of `alias` and `family`."""
    entries = [F.lit(name) for pair in config.product_aliases.items() for name in pair]
    aliases = F.create_map(*entries).cast("map<string,string>")
    return spark.tvf.explode(aliases).toDF("alias", "family")


def filter_to_close_dates(
    df: DataFrame, close_dates: DataFrame, date_col: str
) -> DataFrame:
    """Keep the rows whose `date_col` is a close date.

    The broadcast is bounded because there is at most one close per day in the run's date range.
    """
    return df.join(
        F.broadcast(close_dates), F.col(date_col) == F.col("close_date"), "left_semi"
    )


def customer_id(source: str, config: ScreeningConfig) -> Column:
    """Parse a source's customer ID, stripping noise for all sources except the finance feed."""
    if source == FINANCE:
        return parse_id("customer_id")
    return clean_id("customer_id", config.id_noise)


def parse_first_due(feed: str) -> Column:
    """Parse a feed's first due date. The finance feed encodes it as a yyyyMMdd integer."""
    return (
        parse_yyyymmdd("source_first_due")
        if feed == FINANCE
        else conform_date("source_first_due")
    )


def feed_product(feed: str, config: ScreeningConfig) -> Column:
    """Return the product expression for a feed. Only the retail feed has multiple products."""
    if feed == RETAIL:
        return product_family("product", config.product_aliases)
    return F.lit(config.finance_product if feed == FINANCE else config.card_product)


def normalize_feed(df: DataFrame, feed: str, config: ScreeningConfig) -> DataFrame:
    """Map all rows of one of the `FEEDS` to the portfolio schema. Unparseable values become null."""
    first_due = parse_first_due(feed)
    return df.select(
        conform_date("snapshot_date").alias("snapshot_date"),
        customer_id(feed, config).alias("customer_id"),
        "loan_id",
        "balance",
        "dpd",
        conform_date("opened_date").alias("opened_date"),
        first_due.alias("source_first_due"),
        due_date_offset(first_due, config.installment_days).alias("second_due"),
        feed_product(feed, config).alias("product"),
        "amount",
    )


def opened_in_scope(config: ScreeningConfig) -> Column:
    """Return a predicate for loans opened recently enough to be screened."""
    return F.col("opened_date") >= config.opened_from


def conform_feed(
    df: DataFrame, feed: str, close_dates: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Normalize a feed and filter to close-date snapshots of in-scope loans, keeping duplicates."""
    in_scope = normalize_feed(df, feed, config).filter(opened_in_scope(config))
    return filter_to_close_dates(in_scope, close_dates, "snapshot_date")


def resolve_first_due(
    snapshots: DataFrame,
    inferred: DataFrame,
    config: ScreeningConfig,
    hot_keys: HotKeys,
) -> DataFrame:
    """Build the portfolio by adding the effective `first_due` to every snapshot.

    Source due dates are unreliable for cards, so cards use the date inferred from history, or null
    if there is none. Other loans keep their source date and bypass the join.
    """
    is_card = F.col("product").eqNullSafe(config.card_product)
    non_cards = snapshots.filter(~is_card).withColumn(
        "first_due", F.col("source_first_due")
    )
    cards = snapshots.filter(is_card)
    return non_cards.unionByName(
        skew_aware_join(cards, inferred, HOLDING_KEYS, "left", hot_keys)
    )
