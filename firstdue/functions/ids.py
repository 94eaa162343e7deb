"""Parse customer IDs, which arrive from the source systems as dirty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, as_column

# Validate first: Spark's cast also trims control characters and throws internally on invalid input.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def parse_id(raw_id: ColumnOrName) -> Column:
    """Parse a string as a 64-bit integer, or null if it is invalid.

    Accepts only digits with an optional sign, leading zeros and surrounding ASCII whitespace.
    """
    id_str = as_column(raw_id).cast("string")
    return F.when(id_str.rlike(_INTEGER_PATTERN), id_str.try_cast("bigint"))


def clean_id(raw_id: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of `substring`, then parse the result with `parse_id`."""
    return parse_id(F.replace(as_column(raw_id).cast("string"), F.lit(substring)))
