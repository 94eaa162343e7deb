"""Published flag values, the never-pay rule and risk classification."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, as_column

SIGNALS = ("fpd", "spd", "never_pay")

# True and false flag values in the published tables.
YES = "Si"
NO = "No"

# Published labels for the eight risk classes, in evaluation order.
NEVER_PAID_RECOVERED = "Nunca pago - Recuperado"
NEVER_PAID = "Nunca pago"
RECOVERED = "Recuperado"
PAID_AFTER_DEFAULT = "Pagó después del FPD"
AT_RISK = "En riesgo"
AT_RISK_UNFLAGGED = "En Riesgo - No marcó FPD"
STABLE = "Estable"
NEEDS_REVIEW = "Revisar"


def flag(condition: Column) -> Column:
    """Convert a condition to a published flag: `YES` if true, `NO` if false or null."""
    return F.when(condition, YES).otherwise(NO)


def is_raised(signal: ColumnOrName) -> Column:
    """Return whether a published flag is set. A null flag counts as unset."""
    return as_column(signal).eqNullSafe(YES)


def any_signal_raised() -> Column:
    """Return whether a mart row has at least one of the three flags set."""
    return reduce(or_, map(is_raised, SIGNALS))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def never_paid(
    paid: ColumnOrName,
    age_days: ColumnOrName,
    latest_dpd: ColumnOrName,
    tolerance: Column | int,
) -> Column:
    """Return whether a loan has no payments and has been delinquent since its first due date.

    Days past due (DPD) may lag `age_days` by up to `tolerance` days.
    """
    return (as_column(paid) == 0) & (
        as_column(age_days) - tolerance <= as_column(latest_dpd)
    )


def risk_class(
    never_pay: ColumnOrName, dpd: ColumnOrName, latest_dpd: ColumnOrName
) -> Column:
    """Classify a loan by its change in DPD between the last close and the latest observation."""
    closing_dpd = as_column(dpd)
    current_dpd = F.coalesce(latest_dpd, F.lit(0))
    never_pay_class = F.when(current_dpd < 1, NEVER_PAID_RECOVERED).otherwise(
        NEVER_PAID
    )
    delinquent_class = (
        F.when(current_dpd == 0, RECOVERED)
        .when(current_dpd < closing_dpd, PAID_AFTER_DEFAULT)
        .otherwise(AT_RISK)
    )
    non_delinquent_class = F.when(current_dpd > 0, AT_RISK_UNFLAGGED).when(
        current_dpd == 0, STABLE
    )
    matched_class = (
        F.when(is_raised(never_pay), never_pay_class)
        .when(closing_dpd > 0, delinquent_class)
        .when(closing_dpd == 0, non_delinquent_class)
    )
    return F.coalesce(matched_class, F.lit(NEEDS_REVIEW))
