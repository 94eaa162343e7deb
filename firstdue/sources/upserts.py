"""A Parquet table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.operators.prefilter import mark_bloom_filter_matches
from firstdue.sources import files
from firstdue.sources.partitioned import write_partitions


@dataclass(frozen=True)
class _Manifest:
    """Committed table state: each partition's active side (0 or 1) and the pending delta count."""

    number: int = 0
    sides: dict[str, int] = field(default_factory=dict)
    deltas: int = 0
    last_batch: int = -1


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that stores each upsert as a delta until compaction.

    Active files are never modified: compaction writes to the inactive copy (side) of each affected
    partition, then commits a small manifest to switch over. The writer can therefore be
    interrupted safely at any point. Concurrent writers are not supported.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The merge key columns that `combine` groups by.
        partition: A non-null, low-cardinality integer that is equal for rows merged together.
        combine: Reduces row versions to the current ones. Must not depend on call order.
        compact_every: The number of pending deltas at which an upsert triggers compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: Column
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def read(self) -> DataFrame:
        """Read the current rows, shuffling only those that a pending delta may affect."""
        manifest = self._journal()
        base_df = self._partitions(manifest.sides)
        return (
            self._merged(base_df, self._deltas(manifest))
            if manifest.deltas
            else base_df
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, skipping the write if `batch_id` has already been committed."""
        manifest = self._journal()
        if batch_id is not None:
            if batch_id <= manifest.last_batch:
                return
            manifest = replace(manifest, last_batch=batch_id)
        if not manifest.sides:
            self._replace_partitions(manifest, self.combine(df))
            return
        df.write.parquet(self._delta_path(manifest.deltas), mode="overwrite")
        self._commit(manifest, deltas=manifest.deltas + 1)
        if manifest.deltas + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge pending deltas into the affected partitions, rewriting each partition once."""
        manifest = self._journal()
        deltas_df = self._deltas(manifest)
        affected = {
            str(part)
            for (part,) in deltas_df.select(self.partition).distinct().collect()
        }
        base_df = self._partitions(
            {p: side for p, side in manifest.sides.items() if p in affected}
        )
        self._replace_partitions(manifest, self._merged(base_df, deltas_df), affected)

    def _merged(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        flagged_df = mark_bloom_filter_matches(base_df, deltas_df, self.keys)
        may_match = F.col("may_match")
        merged_df = self.combine(
            flagged_df.filter(may_match).drop("may_match").unionByName(deltas_df)
        )
        return flagged_df.filter(~may_match).drop("may_match").unionByName(merged_df)

    def _replace_partitions(
        self, manifest: _Manifest, df: DataFrame, affected: set[str] | None = None
    ) -> None:
        side_0_parts = [int(part) for part, side in manifest.sides.items() if side == 0]
        partition_cols = {
            "part": self.partition,
            "side": self.partition.isin(side_0_parts).cast("int"),
        }
        base_dir = files.join(self.path, "partitions")
        write_partitions(df.withColumns(partition_cols), base_dir, *partition_cols)
        if affected is None:
            affected = {
                name.removeprefix("part=")
                for name in files.list_subfolders(self.spark, base_dir)
            }
        new_sides = {part: 1 - manifest.sides.get(part, 1) for part in affected}
        self._commit(manifest, sides=manifest.sides | new_sides, deltas=0)

    def _partitions(self, sides: dict[str, int]) -> DataFrame:
        paths = (
            f"{self.path}/partitions/part={part}/side={side}"
            for part, side in sides.items()
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _deltas(self, manifest: _Manifest) -> DataFrame:
        paths = map(self._delta_path, range(manifest.deltas))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _delta_path(self, index: int) -> str:
        return files.join(self.path, "deltas", str(index))

    def _journal(self) -> _Manifest:
        """Read the latest manifest.

        Commits alternate between two files, so a partial write leaves the previous state intact.
        """
        entries = (
            files.read_json(self.spark, self._journal_path(slot)) for slot in (0, 1)
        )
        return max(
            (_Manifest(**entry) for entry in entries),
            key=lambda manifest: manifest.number,
        )

    def _commit(self, manifest: _Manifest, **changes: Any) -> None:
        manifest = replace(manifest, number=manifest.number + 1, **changes)
        files.write_json(
            self.spark, self._journal_path(manifest.number % 2), asdict(manifest)
        )

    def _journal_path(self, slot: int) -> str:
        return files.join(self.path, f"_journal_{slot}.json")
