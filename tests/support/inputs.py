"""Helpers for writing small test inputs. All loans, customers and dirty values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firstdue.sources.schemas import CALENDAR, CARDS, FINANCE, HISTORY, RETAIL, SCHEMAS

Tables = dict[str, list[dict[str, Any]]]


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping[str, Any]]) -> None:
    """Write one Parquet file using the schema of `table_name`. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_inputs(data_dir: Path, tables: Tables) -> str:
    """Write all five input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def to_feed_format(feed: str, snapshot: Mapping[str, Any]) -> dict[str, Any]:
    """Return a copy of the snapshot with its dates converted to the source format of `feed`."""
    row = dict(snapshot)
    if feed == FINANCE and isinstance(row.get("source_first_due"), date):
        row["source_first_due"] = int(f"{row['source_first_due']:%Y%m%d}")
    if feed == CARDS:
        for name in ("snapshot_date", "opened_date"):
            row[name] = row.get(name) and datetime.combine(
                row[name], time(23, 59, 59, 999999)
            )
    return row


def generate_edge_case_tables(seed: int, loans: int = 120) -> Tables:
    """Generate low-cardinality inputs with frequent ties, duplicates, nulls and conflicts."""
    rng = random.Random(seed)
    month_ends = [
        date(2024 + m // 12, m % 12 + 1, 1) - timedelta(1) for m in range(8, 21)
    ]
    close_dates = [
        *month_ends,
        date(2024, 10, 29),
        date(2024, 12, 15),
        date(2025, 8, 8),
    ]
    flags_by_date = {
        date(2025, 3, 31): ["npp", None],
        date(2024, 9, 30): ["BPP", "NPP", "NPP"],
    }
    tables: Tables = {name: [] for name in SCHEMAS}
    tables[CALENDAR] = [
        {"close_date": day, "flag": flag}
        for day in [*close_dates, None]
        for flag in flags_by_date.get(day, ["BPP"])
    ]
    products = ["PRESTAMO AUTO", " prestamo de auto/moto", "Financomer ", "LEASING", ""]
    balances = [Decimal(text) for text in ("90", "90", "90", "89.99", "50", "-50")]
    dpd_values = [0, 0, 0, 0, 0, 1, 5, 5, 30, 31, 61, 95, -1]

    def add_noise(value: Any, *alternatives: Any) -> Any:
        return value if rng.random() < 0.85 else rng.choice([None, *alternatives])

    def make_raw_id(customer_id: int) -> str | None:
        return add_noise(
            str(customer_id),
            f"{customer_id}á",
            f" +0{customer_id}\t",
            f"{customer_id}.0",
            "",
        )

    def append_with_duplicates(table_name: str, row: dict[str, Any]) -> None:
        tables[table_name] += [row] * rng.choice([1, 1, 1, 2])

    for loan_id in range(2**33, 2**33 + loans):
        feed = rng.choice([FINANCE, CARDS, RETAIL])
        product = "TARJETA DE CREDITO" if feed == CARDS else rng.choice(products)
        opened_date = date(2024, 8, 1) + timedelta(
            rng.choice([0, 0, 30, 31, 60, 95, 130, 190, 360])
        )
        due_date = opened_date + timedelta(rng.choice([15, 30, 45]))
        dpd_profile = rng.choice([dpd_values, [0], [0] * 12 + [3], None])
        for customer_id in rng.sample(range(loans), rng.choice([1, 1, 1, 2, 2, 3])):
            customer_id = rng.choice([customer_id, customer_id, customer_id, 7])
            closes_near_due = [
                day for day in close_dates if -20 < (day - due_date).days < 130
            ]
            for day in rng.choices(closes_near_due or close_dates, k=rng.randrange(12)):
                row_feed = feed if rng.random() < 0.9 else RETAIL
                snapshot = {
                    "snapshot_date": add_noise(day, day - timedelta(1)),
                    "customer_id": make_raw_id(customer_id),
                    "loan_id": add_noise(loan_id, loan_id, loan_id),
                    "balance": add_noise(rng.choice(balances)),
                    "dpd": add_noise(rng.choice(dpd_profile or dpd_values)),
                    "opened_date": add_noise(
                        opened_date, date(2022, 12, 31), opened_date + timedelta(1)
                    ),
                    "source_first_due": add_noise(
                        due_date, due_date + timedelta(3), due_date - timedelta(40)
                    ),
                    "product": add_noise(product, *products),
                    "amount": add_noise(Decimal(100), Decimal(0), Decimal(3000)),
                }
                append_with_duplicates(row_feed, to_feed_format(row_feed, snapshot))
            offsets = [-5, 0, 1, 7, 15, 16, 29, 30, 31, 33, 45, 60, 61, 89, 90, 119]
            obs_dates = [
                due_date + timedelta(n) for n in offsets[: rng.choice([2, 6, 16, 16])]
            ]
            for day in rng.choices(
                obs_dates + closes_near_due[:2], k=rng.randrange(24)
            ):
                unpaid_days = max((day - due_date).days - rng.choice([0, 15, 16]), 0)
                dpd = rng.choice(dpd_profile) if dpd_profile else unpaid_days
                new_customer_id = (
                    customer_id if rng.random() < 0.95 else rng.randrange(loans)
                )
                loaded_at = datetime.combine(day, time()) + timedelta(
                    rng.choice([0, 1, 1, 1, 2, 80])
                )
                observation = {
                    "obs_date": add_noise(day, day, day - timedelta(3)),
                    "loan_id": add_noise(loan_id, loan_id, loan_id),
                    "customer_id": make_raw_id(customer_id),
                    "customer_id_new": make_raw_id(new_customer_id),
                    "product": add_noise(product, product.lower(), *products),
                    "obs_dpd": add_noise(dpd, dpd, dpd, dpd, dpd),
                    "next_due": add_noise(due_date, due_date + timedelta(30)),
                    "opened_date": add_noise(opened_date, date(1900, 1, 1)),
                    "loan_status": add_noise(" al día", "EN ATRASO", "Ñ", ""),
                    "loaded_at": add_noise(loaded_at),
                }
                append_with_duplicates(HISTORY, observation)
    return tables
