"""Detect and quarantine raw rows that the screening would silently drop or misinterpret."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.dates import conform_date
from firstdue.operators.portfolio import (
    FEEDS,
    customer_id,
    feed_product,
    parse_first_due,
)
from firstdue.operators.rows import union_with_label
from firstdue.session import run_concurrently
from firstdue.sources.inputs import Inputs
from firstdue.sources.schemas import HISTORY, RETAIL
from firstdue.sources.warehouse import Warehouse

SOURCES = (*FEEDS, HISTORY)


def failure_rules(source: str, config: ScreeningConfig) -> dict[str, Column]:
    """Map each validation rule for one of the `SOURCES` to a predicate matching invalid rows."""
    date_col, dpd_col = (
        ("obs_date", "obs_dpd") if source == HISTORY else ("snapshot_date", "dpd")
    )
    rules = {
        "no_date": F.col(date_col).isNull(),
        "no_loan": F.col("loan_id").isNull(),
        "bad_customer": customer_id(source, config).isNull(),
        "bad_dpd": F.col(dpd_col).isNull() | (F.col(dpd_col) < 0),
        "no_opened": F.col("opened_date").isNull(),
    }
    if source in FEEDS:
        first_due = parse_first_due(source)
        rules["bad_first_due"] = first_due.isNull() | (
            first_due < conform_date("opened_date")
        )
    if source == RETAIL:
        rules["no_family"] = feed_product(source, config).isNull()
    return rules


def get_invalid_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return the rows that fail any rule, adding the rule names in a `failed_rules` column."""
    failed_rules = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in rules.items()))
    )
    return df.filter(reduce(or_, rules.values())).withColumn(
        "failed_rules", failed_rules
    )


def validate_inputs(
    inputs: Inputs, config: ScreeningConfig, warehouse: Warehouse
) -> DataFrame:
    """Validate schemas, overwrite the quarantine tables, and count failures per source and rule.

    Rules are evaluated once, when writing the quarantine tables; counts are read from those tables.
    """
    inputs.check_schemas(SOURCES)
    quarantine = warehouse.section("quarantine")

    def validate_source(source: str) -> DataFrame:
        df = inputs.scan(source)
        rules = failure_rules(source, config)
        quarantined = quarantine.replace(source, get_invalid_rows(df, rules))
        failure_counts = [
            F.count_if(F.array_contains("failed_rules", name)).alias(name)
            for name in rules
        ]
        return (
            quarantined.agg(*failure_counts, F.count("*").alias("any"))
            .unpivot([], None, "rule", "failed_rows")
            .withColumn("row_count", df.groupBy().count().scalar())
        )

    reports = run_concurrently(
        inputs.spark, *(partial(validate_source, source) for source in SOURCES)
    )
    return union_with_label(dict(zip(SOURCES, reports, strict=True)), "source")
