"""Normalize free-text labels such as products and statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName


def normalize_label(label: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase, preserving accents and other whitespace."""
    return F.upper(F.trim(label))


def product_family(product: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Map a product name to its family, or null if no alias matches.

    The aliases are inlined in the query plan as literals. This avoids a join and lets Spark prune
    a scan that filters on a family absent from the mapping.
    """
    label = normalize_label(product)
    family_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for family in dict.fromkeys(aliases.values()):
        family_aliases = [alias for alias in aliases if aliases[alias] == family]
        family_expr = family_expr.when(label.isin(family_aliases), family)
    return family_expr


def normalize_product(product: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Normalize a product name and apply its mapping from `aliases`, if any."""
    return F.coalesce(product_family(product, aliases), normalize_label(product))
