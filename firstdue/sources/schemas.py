"""Names and schemas of the five raw inputs. All columns are nullable and rows may be duplicated."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CALENDAR = "reporting_calendar"
FINANCE = "finance_snapshots"
CARDS = "card_snapshots"
RETAIL = "retail_snapshots"
HISTORY = "delinquency_history"

MONEY = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    CALENDAR: _schema(close_date=DateType(), flag=StringType()),
    FINANCE: _schema(
        snapshot_date=DateType(),
        customer_id=StringType(),
        loan_id=LongType(),
        balance=MONEY,
        dpd=IntegerType(),
        opened_date=DateType(),
        source_first_due=IntegerType(),
        amount=MONEY,
    ),
    CARDS: _schema(
        snapshot_date=TimestampNTZType(),
        customer_id=StringType(),
        loan_id=LongType(),
        balance=MONEY,
        dpd=IntegerType(),
        opened_date=TimestampNTZType(),
        source_first_due=DateType(),
        amount=MONEY,
    ),
    RETAIL: _schema(
        snapshot_date=DateType(),
        customer_id=StringType(),
        loan_id=LongType(),
        balance=MONEY,
        dpd=IntegerType(),
        opened_date=DateType(),
        source_first_due=DateType(),
        product=StringType(),
        amount=MONEY,
    ),
    HISTORY: _schema(
        obs_date=DateType(),
        loan_id=LongType(),
        customer_id=StringType(),
        customer_id_new=StringType(),
        product=StringType(),
        obs_dpd=IntegerType(),
        next_due=DateType(),
        opened_date=DateType(),
        loan_status=StringType(),
        loaded_at=TimestampNTZType(),
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its declared schema."""


def find_schema_mismatches(name: str, actual_schema: StructType) -> list[str]:
    """Return a message for each column of input `name` that is missing or has the wrong type."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            mismatches.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return mismatches
