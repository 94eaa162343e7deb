"""Base class for streaming jobs, providing file sources, checkpointing and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firstdue.plans.publishing import PublishedScreening
from firstdue.session import SHUFFLE_PARTITIONS_KEY, run_concurrently, settings
from firstdue.sources import files
from firstdue.sources.loads import assign_load_number
from firstdue.sources.schemas import CARDS, HISTORY, SCHEMAS

# Keep state that grows with the portfolio on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A load may be a directory. By default, Spark skips files over a week older than the newest one.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Allowing more concurrent writers than output partitions lets tasks skip sorting before the write.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Small row groups limit each writer's buffer and let many tasks read a load in parallel.
_LOAD_WRITE_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

# The arrival time column for each source.
_ARRIVAL_COLUMNS = {HISTORY: "loaded_at", CARDS: "snapshot_date"}


class StreamJob(ABC):
    """A checkpointed, resumable stream from landing directories into a run's warehouse.

    Spark reprocesses a micro-batch after a failure, so `write_batch` must be idempotent.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[str, ...]] = (HISTORY,)
    output_mode: ClassVar[str] = "append"
    spark_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, run: PublishedScreening) -> None:
        self.spark = run.inputs.spark
        self.config = run.config
        self.folder = run.warehouse.section(self.name)
        self.run = run

    def prepare(self) -> None:
        """Refresh the job's non-streaming inputs.

        Called on every start, and before every micro-batch when using a processing-time trigger.
        """

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the raw streams listed in `sources`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(
        self,
        landing: str,
        every: str | None = None,
        max_batch_bytes: int = 256 * 2**30,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query over the unprocessed Parquet files under `<landing>/<source>`.

        Args:
            every: Trigger interval for a long-running query, such as "10 minutes". By default
                the query stops after processing all available data.
            max_batch_bytes: Maximum micro-batch size per source when processing a backlog.
            partitions: Number of shuffle partitions, defaulting to the session setting. The
                number of state partitions is fixed on the first start.
        """
        self.prepare()
        reader = self.spark.readStream.options(
            **_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=max_batch_bytes
        )
        streams = []
        for source in self.sources:
            source_dir = files.join(landing, source)
            files.make_folder(self.spark, source_dir)
            streams.append(reader.schema(SCHEMAS[source]).parquet(source_dir))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if every:
                self.prepare()
            self.write_batch(batch_df, batch_id)

        with settings(self.spark, {**shuffle_conf, **self.spark_settings}):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.folder.path("checkpoint"))
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def replay(self, loads: int = 3) -> DataFrame:
        """Replay the run's inputs through a new job in arrival order and return its result.

        The job stops after each load and resumes from its checkpoint, simulating scheduled runs.
        """
        if files.exists(self.spark, self.folder.root):
            raise FileExistsError(
                f"{self.folder.root} already holds a job; rows would count twice"
            )
        staging = self.folder.path("outbox")
        landing = self.folder.path("landing")

        def stage_loads(source: str) -> None:
            source_df = self.run.inputs.scan(source)
            loads_df = source_df.withColumn(
                "load", assign_load_number(source_df, _ARRIVAL_COLUMNS[source], loads)
            )
            writer = loads_df.write.options(**_LOAD_WRITE_OPTIONS)
            writer.parquet(files.join(staging, source), partitionBy="load")

        staging_tasks = [partial(stage_loads, source) for source in self.sources]
        with settings(self.spark, {_MAX_FILE_WRITERS_KEY: str(loads + 1)}):
            run_concurrently(self.spark, self.prepare, *staging_tasks)
        for load_number in range(loads):
            for load_dir in (
                files.join(source, f"load={load_number}") for source in self.sources
            ):
                if files.exists(self.spark, files.join(staging, load_dir)):
                    files.move(
                        self.spark,
                        files.join(staging, load_dir),
                        files.join(landing, load_dir),
                    )
            self.start(landing).awaitTermination()
        return self.result()
