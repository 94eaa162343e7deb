"""A screening run that persists its tables and can resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame

from firstdue.config import ScreeningConfig
from firstdue.operators.mart import duplicate_loans
from firstdue.operators.rows import sort_for_output
from firstdue.plans.screening import Builder, Screening
from firstdue.session import run_concurrently, settings
from firstdue.sources.inputs import Inputs
from firstdue.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PORTFOLIO_TABLES = ("close_calendar", "product_mapping", "portfolio_build")
FPD_TABLES = ("fpd_at_close", "fpd_result")
SPD_TABLES = ("spd_candidates", "spd_evidence", "spd_result")
NEVER_PAY_TABLES = ("latest_state", "payment_evidence", "never_pay_result")
TABLES = (
    *PORTFOLIO_TABLES,
    *FPD_TABLES,
    *SPD_TABLES,
    "fpd_spd",
    *NEVER_PAY_TABLES,
    "default_mart",
)

# Tables that users browse directly are sorted on write.
_WRITE_ORDER = {
    "close_calendar": ("close_date",),
    "fpd_at_close": ("loan_id", "close_date"),
    "spd_result": ("loan_id", "snapshot_date"),
}

# The only table that can be much larger than the inputs. No stage reads it, so none blocks on it.
_AUDIT_TABLE = "latest_state"

# History scans that are worth materializing when both of their consumers are being published.
_SHARED_STAGE_CONSUMERS = {
    "late_days": {"fpd_result", "spd_evidence"},
    "history_marks": {"latest_state", "never_pay_result"},
}

# Grouping by holding is high-cardinality. Spark's small first-level hash map fills immediately and
# then only adds a wasted lookup per row.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def tables_through(last_table: str) -> tuple[str, ...]:
    """Return the run's table names in order, up to and including `last_table`."""
    return TABLES[: TABLES.index(last_table) + 1]


class PublishedScreening(Screening):
    """A screening run whose stages can be published to a warehouse and then read back from it.

    Args:
        warehouse: The target warehouse. If omitted, a temporary one is created on first use.
        resume: Reuse tables completed by a run with the same configuration and inputs. Tables
            that are missing, partially written or from a different run are rebuilt.
        as_published: When resuming, reuse completed tables from any run and write none.
    """

    def __init__(
        self,
        inputs: Inputs,
        config: ScreeningConfig,
        warehouse: Warehouse | None = None,
        resume: bool = False,
        as_published: bool = False,
    ) -> None:
        super().__init__(inputs, config)
        self._warehouse = warehouse
        self._resume = resume
        self._as_published = as_published
        self._to_write: set[str] = set()

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that this run publishes to."""
        with self._locks["warehouse"]:
            self._warehouse = self._warehouse or Warehouse.temporary(self.inputs.spark)
            return self._warehouse

    @cached_property
    def run_id(self) -> str:
        """A hash of the config and input version. Runs with the same ID produce the same tables."""
        return hashlib.sha256(
            (self.config.to_json() + self.inputs.version()).encode()
        ).hexdigest()

    def run(self) -> DataFrame:
        """Publish all tables, report loans with multiple mart rows, and return the stored mart.

        The mart is completed before the audit table is started. Intermediate results are released.
        """
        # Create any temporary warehouse before the `with` block, or it would be released on exit.
        warehouse = self.warehouse
        with self._releasing_all_but(TABLES), settings(
            warehouse.spark, _HIGH_CARDINALITY_AGG_CONF
        ):
            steps = [
                partial(
                    self.publish, *(name for name in TABLES if name != _AUDIT_TABLE)
                )
            ]
            if not self._is_finished(_AUDIT_TABLE):
                steps.append(
                    partial(getattr, self.share("last_day_rows"), "last_day_rows")
                )
            run_concurrently(warehouse.spark, *steps)
            publish_audit = partial(self.publish, _AUDIT_TABLE)
            run_concurrently(warehouse.spark, self._report_duplicates, publish_audit)
        return self.default_mart

    def published(self, name: str) -> DataFrame:
        """Read a completed table regardless of which run wrote it, or build it if there is none."""
        return (
            self.warehouse.read(name)
            if self.warehouse.sealed_by(name)
            else self.publish(name)
        )

    def publish(self, *names: str) -> DataFrame:
        """Write the given stages with their statistics, and return the last one as stored.

        Each stage waits only for its own dependencies, so independent stages run concurrently.
        """
        unknown_tables = [name for name in names if name not in TABLES]
        if unknown_tables:
            raise ValueError(f"not tables of a run: {', '.join(unknown_tables)}")
        self._to_write = {name for name in names if not self._is_finished(name)}
        if self._as_published and self._to_write:
            missing_tables, self._to_write = sorted(self._to_write), set()
            raise FileNotFoundError(f"not published: {', '.join(missing_tables)}")
        for name in names:
            self._computed.pop(name, None)
        shared_stages = [
            name
            for name, consumers in _SHARED_STAGE_CONSUMERS.items()
            if consumers <= self._to_write
        ]
        self.share(*shared_stages)
        with settings(self.inputs.spark, _HIGH_CARDINALITY_AGG_CONF):
            run_concurrently(
                self.inputs.spark,
                *(partial(getattr, self, name) for name in ("run_id", *shared_stages)),
                *(partial(self._publish, name) for name in names),
            )
        return getattr(self, names[-1])

    def _publish(self, name: str) -> None:
        getattr(self, name)
        if name in self._to_write:
            self.warehouse.seal(name, self.run_id, self.warehouse.analyze(name))
            log.info("stored %s", name)

    def _report_duplicates(self) -> None:
        if duplicate_count := duplicate_loans(self.default_mart).count():
            log.warning(
                "%d loans have several mart rows; duplicate_loans lists them",
                duplicate_count,
            )

    def _is_kept(self, name: str) -> bool:
        return (
            name in self._to_write or super()._is_kept(name) or self._is_finished(name)
        )

    def _compute(self, name: str, build: Builder) -> DataFrame:
        if name in self._to_write:
            df = build(self)
            if name in _WRITE_ORDER:
                df = sort_for_output(df, *_WRITE_ORDER[name])
            return self.warehouse.replace(name, df)
        if self._is_finished(name):
            log.info("%s is already finished", name)
            return self.warehouse.read(name)
        return super()._compute(name, build)

    def _is_finished(self, name: str) -> bool:
        if (
            not self._resume
            or name not in TABLES
            or not (stored_run_id := self.warehouse.sealed_by(name))
        ):
            return False
        return self._as_published or (
            stored_run_id == self.run_id and self.warehouse.has_statistics(name)
        )
