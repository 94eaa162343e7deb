"""The data mart combining the three default flags, with duplicate checks and change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.flags import flag, is_raised
from firstdue.operators.rows import sort_for_output
from firstdue.operators.skew import HotKeys, replicate_rows

FPD_SPD_COLUMNS = [
    "row_rank",
    "close_date",
    "customer_id",
    "loan_id",
    "product",
    "amount",
    "balance",
    "fpd_dpd",
    "opened_date",
    "first_due",
    "second_due",
    "fpd",
    "spd",
]
MART_COLUMNS = [
    *FPD_SPD_COLUMNS,
    "never_pay",
    "risk_class",
    "latest_dpd",
    "loan_status",
    "report_year",
    "report_month",
]


def fpd_spd(fpd: DataFrame, spd: DataFrame, hot: HotKeys) -> DataFrame:
    """Left join first (FPD) to second (SPD) payment default rows on holding and product.

    Spark cannot split skewed partitions on the nullable side of an outer join, so that side is
    aggregated to counts and the rows are replicated after the join.
    """
    join_keys = [*HOLDING_KEYS, "product"]
    spd_counts = spd.groupBy(*join_keys, "spd").agg(F.count("*").alias("copies"))
    joined = fpd.join(spd_counts, join_keys, "left").select(
        *FPD_SPD_COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies")
    )
    return replicate_rows(joined, "copies", spread=bool(hot)).drop("copy")


def is_spd_eligible(is_fpd: Column, config: ScreeningConfig) -> Column:
    """Return whether a holding's FPD row has matching SPD rows.

    Its own snapshot is an SPD candidate, so a match exists unless an id or the product is null,
    or the holding is excluded as a first payment defaulter.
    """
    has_join_keys = all_not_null(*HOLDING_KEYS, "product")
    return has_join_keys & ~is_fpd if config.spd_excludes_fpd else has_join_keys


def default_mart(
    fpd: DataFrame,
    spd_evidence: DataFrame,
    never_pay: DataFrame,
    config: ScreeningConfig,
) -> DataFrame:
    """Build one row per holding with its FPD, SPD and never pay flags and its risk class.

    A flag is null where its rule has no result for the same holding and product. All inputs have
    one row per holding and are joined on the holding keys alone, which reuses their partitioning.
    """
    spd_flags = spd_evidence.select(*HOLDING_KEYS, "spd_in_window")
    never_pay_struct = F.struct(
        "product", "never_pay", "risk_class", "latest_dpd", "loan_status"
    )
    matched = F.when(F.col("verdict.product") == F.col("product"), F.col("verdict"))
    spd = F.when(
        is_spd_eligible(is_raised("fpd"), config), flag(F.col("spd_in_window") == 1)
    )
    return (
        fpd.join(spd_flags, HOLDING_KEYS, "left")
        .join(
            never_pay.select(*HOLDING_KEYS, never_pay_struct.alias("verdict")),
            HOLDING_KEYS,
            "left",
        )
        .withColumns(
            {
                "spd": spd,
                "never_pay": matched["never_pay"],
                "risk_class": matched["risk_class"],
                "latest_dpd": F.coalesce(matched["latest_dpd"], "fpd_dpd"),
                "loan_status": F.coalesce(matched["loan_status"], F.lit("")),
            }
        )
        .select(MART_COLUMNS)
    )


def duplicate_loans(mart: DataFrame) -> DataFrame:
    """Return loans with more than one mart row, in descending order of row count."""
    counts = mart.groupBy("loan_id").agg(F.count("*").alias("items"))
    return sort_for_output(
        counts.filter(F.col("items") > 1), F.desc("items"), "loan_id"
    )


def mart_changes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Diff two marts, returning one row per holding in either with its change `action`.

    The action is insert, update, delete or keep. The mart columns hold the new values, or the old
    ones for a delete. Keys are compared null-safely.
    """

    def to_keyed_struct(mart: DataFrame, alias: str) -> DataFrame:
        return mart.select(
            F.struct(*HOLDING_KEYS).alias("key"), F.struct(*MART_COLUMNS).alias(alias)
        )

    before, after = F.col("before"), F.col("after")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before == after, "keep")
        .otherwise("update")
    )
    return (
        to_keyed_struct(old_mart, "before")
        .join(to_keyed_struct(new_mart, "after"), "key", "full")
        .select(action.alias("action"), F.coalesce(after, before).alias("row"))
        .select("action", "row.*")
    )
