"""Hand-written synthetic loan histories, dated by day offset from a shared first due date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import Any

from firstdue import ScreeningConfig
from firstdue.sources.schemas import CALENDAR, CARDS, HISTORY, RETAIL, SCHEMAS
from tests.support.inputs import Tables, to_feed_format

FIRST_DUE_DATE = date(2024, 2, 10)
OPENED_DATE = date(2024, 1, 10)
CLOSES = [date(2024, month + 1, 1) - timedelta(1) for month in range(1, 6)]
CONFIG = ScreeningConfig(as_of=date(2024, 6, 15))


def day(offset: int) -> date:
    """Return the date `offset` days after the first due date."""
    return FIRST_DUE_DATE + timedelta(offset)


def observation(
    loan_id: int, offset: int, dpd: int | None, **overrides: Any
) -> dict[str, Any]:
    """Build a personal loan history row. The customer ID defaults to 1000 + `loan_id`."""
    return {
        "obs_date": day(offset),
        "loan_id": loan_id,
        "customer_id": str(1000 + loan_id),
        "customer_id_new": overrides.get("customer_id", str(1000 + loan_id)),
        "product": "PRESTAMO PERSONAL",
        "obs_dpd": dpd,
        "next_due": FIRST_DUE_DATE,
        "opened_date": OPENED_DATE,
        "loan_status": " vigente ",
        **overrides,
    }


@dataclass(frozen=True)
class Loan:
    """A test loan with snapshots on days 19 and 80, and a history of `offset:dpd` entries."""

    loan_id: int
    snapshot_dpd: tuple[int | None, int | None]
    history: str
    feed: str = RETAIL
    product: str = "PRESTAMO PERSONAL"
    customer: str | None = None
    opened: date = OPENED_DATE
    reported_due: date | int = FIRST_DUE_DATE


def loan_tables(loans: Iterable[Loan]) -> Tables:
    """Build the five input tables for the given loans."""
    tables: Tables = {name: [] for name in SCHEMAS}
    tables[CALENDAR] = [
        {"close_date": close_date, "flag": "NPP"} for close_date in CLOSES
    ]
    for loan in loans:
        common_fields = {
            "customer_id": loan.customer or str(1000 + loan.loan_id),
            "product": CONFIG.card_product if loan.feed == CARDS else loan.product,
            "opened_date": loan.opened,
        }
        for offset, dpd in zip((19, 80), loan.snapshot_dpd, strict=True):
            snapshot = {
                "snapshot_date": day(offset),
                "loan_id": loan.loan_id,
                "balance": Decimal(900),
                "dpd": dpd,
                "source_first_due": loan.reported_due,
                "amount": Decimal(1000),
                **common_fields,
            }
            tables[loan.feed].append(to_feed_format(loan.feed, snapshot))
        for entry in loan.history.split():
            offset, dpd = map(int, entry.split(":"))
            tables[HISTORY].append(
                observation(loan.loan_id, offset, dpd, **common_fields)
            )
    return tables
