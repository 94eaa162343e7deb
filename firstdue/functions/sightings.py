"""Pack an observation's date and days past due (DPD) into one order-preserving integer.

Taking `max` of a struct forces Spark to sort the full history first, whereas `max` of an integer
can use hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, as_column

# The low bits hold any 32-bit DPD value, offset so that 0 is reserved for null.
_DPD_BITS = 33
_DPD_OFFSET = 2**32


def pack_observation(date: ColumnOrName, dpd: ColumnOrName) -> Column:
    """Pack an observation into an integer that sorts by date, then by DPD with nulls first."""
    low_bits = F.coalesce(as_column(dpd) + _DPD_OFFSET, F.lit(0))
    return F.unix_date(date) * 2**_DPD_BITS + low_bits


def unpack_observation_date(packed: ColumnOrName) -> Column:
    """Extract the date from a `pack_observation` value."""
    return F.date_from_unix_date(F.shiftright(packed, _DPD_BITS).cast("int"))


def unpack_observation_dpd(packed: ColumnOrName) -> Column:
    """Extract the DPD from a `pack_observation` value."""
    low_bits = F.pmod(packed, F.lit(2**_DPD_BITS))
    return F.when(low_bits > 0, low_bits - _DPD_OFFSET).cast("int")
