"""Business parameters for a screening run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from itertools import chain
from typing import Any, Literal

# Maps product names in the retail feed to their product family.
PRODUCT_ALIASES = {
    "PRESTAMO HIPOTECARIO": "PRESTAMO HIPOTECARIO",
    "PRESTAMO HIPOTECARIO CREDIHOGAR": "PRESTAMO HIPOTECARIO",
    "PRESTAMO DE AUTO/MOTO": "PRESTAMO AUTO",
    "PRESTAMO AUTO": "PRESTAMO AUTO",
    "PRESTAMO PERSONAL - VENTA DIGITAL": "PRESTAMO PERSONAL",
    "PRESTAMO PERSONAL": "PRESTAMO PERSONAL",
    "BACK TO BACK LOANS PERSONAL": "PRESTAMO GARANTIZADO",
    "PRESTAMO GARANTIZADO": "PRESTAMO GARANTIZADO",
    "PRESTAMO FINANCOMER": "FINANCOMER",
    "FINANCOMER": "FINANCOMER",
}

# Maps product names in the delinquency history to their canonical name.
HISTORY_PRODUCT_ALIASES = {"PRESTAMO DE AUTO/MOTO": "PRESTAMO AUTO"}

_DATE_FIELDS = ("as_of", "first_close", "opened_from")
_INTEGER_FIELDS = (
    "installment_days",
    "fpd_window_days",
    "spd_window_days",
    "lookback_years",
    "tolerance_days",
)
_FIELD_CHOICES = {
    "spd_excludes_fpd": (False, True),
    "spd_dpd": ("smallest", "first"),
    "payment_evidence": ("all", "any"),
    "known_history_only": (False, True),
}


@dataclass(frozen=True)
class ScreeningConfig:
    """All settings that, together with the input data, determine a run's results.

    Attributes:
        as_of: The run date. Later reporting closes are ignored.
        close_flags: Calendar flags that mark a reporting close.
        first_close: The earliest close date that a run covers.
        opened_from: Loans opened before this date are out of scope.
        installment_days: Days from the first to the second due date.
        fpd_window_days: Days after the first due date in which delinquency counts as a default.
        spd_window_days: Days after the second due date in which delinquency counts as a default.
        lookback_years: Calendar years of history before the run year used to infer due dates.
        tolerance_days: How far days past due (DPD) may lag a loan's age for the loan to still
            count as never paid.
        id_noise: Junk text from the source systems to strip from customer ids.
        finance_product: The product assigned to every loan in the consumer-finance feed.
        card_product: The product assigned to every account in the card feed.
        product_aliases: Mapping from retail product name to product family.
        history_product_folds: Mapping from history product name to canonical name.
        spd_excludes_fpd: Exclude first payment defaulters from the second payment default check.
        spd_dpd: Whether to report the second window's minimum DPD or the DPD on its first
            delinquent day.
        payment_evidence: Whether all or any of a loan's observations must be non-delinquent for
            it to count as having paid.
        known_history_only: Ignore history that was observed or loaded after the run date.
    """

    as_of: date = field(default_factory=date.today)
    close_flags: tuple[str, ...] = ("BPP", "NPP")
    first_close: date = date(2023, 1, 31)
    opened_from: date = date(2023, 1, 1)
    installment_days: int = 30
    fpd_window_days: int = 30
    spd_window_days: int = 30
    lookback_years: int = 2
    tolerance_days: int = 15
    id_noise: str = "á"
    finance_product: str = "FINANCOMER"
    card_product: str = "TARJETA DE CREDITO"
    product_aliases: Mapping[str, str] = field(default_factory=PRODUCT_ALIASES.copy)
    history_product_folds: Mapping[str, str] = field(
        default_factory=HISTORY_PRODUCT_ALIASES.copy
    )
    spd_excludes_fpd: bool = False
    spd_dpd: Literal["smallest", "first"] = "smallest"
    payment_evidence: Literal["all", "any"] = "all"
    known_history_only: bool = False

    def __post_init__(self) -> None:
        for name in _INTEGER_FIELDS:
            value = getattr(self, name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )
        for name, choices in _FIELD_CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if not isinstance(self.close_flags, tuple):
            raise ValueError(
                f"close_flags must be a tuple of flags, not {self.close_flags!r}"
            )
        alias_pairs = [
            *self.product_aliases.items(),
            *self.history_product_folds.items(),
        ]
        for product in chain([self.finance_product, self.card_product], *alias_pairs):
            if product != product.strip(" ").upper():
                raise ValueError(
                    f"product {product!r} must be upper case, without outer spaces"
                )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> ScreeningConfig:
        """Build a configuration from JSON-like values, parsing dates from ISO strings."""
        unknown_keys = sorted(
            set(settings) - {config_field.name for config_field in fields(cls)}
        )
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        values = dict(settings)
        for name in _DATE_FIELDS:
            if isinstance(values.get(name), str):
                values[name] = date.fromisoformat(values[name])
        if isinstance(values.get("close_flags"), list):
            values["close_flags"] = tuple(values["close_flags"])
        return cls(**values)

    def to_json(self) -> str:
        """Serialize to canonical JSON, so equal configurations produce identical strings."""
        return json.dumps(asdict(self), sort_keys=True, default=date.isoformat)

    @property
    def lookback_start(self) -> date:
        """The start date of the lookback window used to infer due dates."""
        return date(self.as_of.year - self.lookback_years, 1, 1)

    def replayed_at(self, run_date: date) -> ScreeningConfig:
        """Return a copy for a point-in-time replay, using only history known on `run_date`."""
        return replace(self, as_of=run_date, known_history_only=True)
