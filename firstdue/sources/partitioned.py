"""Date-partitioned Parquet tables that are updated a few partitions at a time."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName
from firstdue.operators.prefilter import possible_matches
from firstdue.operators.sizing import estimate_task_count
from firstdue.sources import files

_EPOCH = date(1970, 1, 1).toordinal()


def read_or_empty(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet from the paths that exist, returning an empty DataFrame if none do."""
    return spark.read.schema(schema).parquet(
        *(path for path in paths if files.exists(spark, path))
    )


def write_partitions(
    df: DataFrame, path: str, *partition_cols: str, mode: str = "overwrite"
) -> None:
    """Overwrite or append to only the partitions present in `df`.

    The rebalance hint writes small partitions as one file and splits large ones across tasks.
    """
    writer = df.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode=mode, partitionBy=list(partition_cols))


def collect_distinct_dates(
    df: DataFrame, day: str, before: int = 0, after: int = 0
) -> set[date]:
    """Collect the distinct dates in column `day`, each padded by `before` and `after` days.

    The result size is bounded by the number of calendar dates, regardless of data volume.
    """
    rows = df.select(F.unix_date(day)).distinct().dropna().collect()
    ordinals = {
        _EPOCH + days + offset
        for (days,) in rows
        for offset in range(-before, after + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def month_key(day: ColumnOrName) -> Column:
    """Return a date's month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


class MonthlyTable:
    """An append-only table partitioned by the month of a date column.

    Concurrent writers are not supported.

    Args:
        schema: The table schema as a DDL string.
        day: The date column used to derive the month partition. Must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._day = day

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for `dates`, without listing other month partitions."""
        if dates is None:
            return read_or_empty(self.spark, self._schema, self.path).drop("month")
        paths = {
            files.join(self.path, f"month={day.year * 100 + day.month}")
            for day in dates
        }
        # Build one SQL expression because `isin` would make a separate JVM call per date.
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates)) or "NULL"
        df = read_or_empty(self.spark, self._schema, *paths)
        return df.filter(f"{self._day} IN ({date_literals})")

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplication. Not idempotent: a retry writes the rows again."""
        output_df = df.withColumn("month", month_key(self._day))
        write_partitions(output_df, self.path, "month", mode="append")

    def append_distinct(self, df: DataFrame) -> None:
        """Deduplicate and append `df`, without checking against existing rows."""
        self._append_reduced(
            df, df.columns, DataFrame.distinct, estimate_task_count(df)
        )

    def add_missing(self, df: DataFrame) -> None:
        """Append the distinct rows not already in the table, using null-safe equality.

        Only the dates in `df` are read, and only existing rows that may match are shuffled.
        """
        existing_df = self.read(collect_distinct_dates(df, self._day))
        candidates_df = possible_matches(existing_df, df, existing_df.columns)
        combined_df = df.withColumn("stored", F.lit(False)).unionByName(
            candidates_df.withColumn("stored", F.lit(True))
        )

        def find_new_rows(flagged_df: DataFrame) -> DataFrame:
            deduped_df = flagged_df.groupBy(existing_df.columns).agg(
                F.bool_or("stored").alias("stored")
            )
            return deduped_df.filter(~F.col("stored")).drop("stored")

        self._append_reduced(
            combined_df, existing_df.columns, find_new_rows, estimate_task_count(df)
        )

    def _append_reduced(
        self,
        df: DataFrame,
        keys: list[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        num_tasks: int,
    ) -> None:
        """Combine rows with equal `keys` using `reduce_fn` and append the result.

        Large inputs are shuffled only once, by range partitioning with the date as the leading
        key. Each task then reduces a bounded number of rows and writes to few month partitions.
        """
        if num_tasks == 1:
            self.append(reduce_fn(df))
            return
        other_keys = [key for key in keys if key != self._day]
        reduced_df = reduce_fn(df.repartitionByRange(num_tasks, self._day, *other_keys))
        output_df = reduced_df.withColumn("month", month_key(self._day))
        output_df.write.parquet(self.path, mode="append", partitionBy="month")
