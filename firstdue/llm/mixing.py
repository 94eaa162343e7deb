"""Mix sources according to target weights into shards of fixed-length word blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. For each output shard, sample the number of slots allocated to each source (`mix_schedule`).
3. Map a source's n-th slot to one of its blocks using a per-epoch permutation.
4. Join slots to blocks on that index.

Only word counts are shuffled until the text is requested, and no source is funnelled through a
single task.

A null source is treated as a separate source and sorts last. Null or blank text has no words and is
never sampled. Rows are deduplicated on `doc_id`, `source` and `text`, with null as a regular id.
Other columns are passed through regardless of name. Empty input produces an empty mix. The result
is deterministic for the same rows and seed, regardless of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.llm.frames import bind_once, apply_text_updates
from firstdue.llm.mix_schedule import Schedule
from firstdue.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, extract_words
from firstdue.operators.rows import create_literal_df
from firstdue.sources.scratch import ScratchFolder, materialize

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mix.

    Attributes:
        scale: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum passes over a source. Any shortfall is reallocated to other sources.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix of `docs`.

    Attributes:
        layout: Each `document` with its `size`, and its source's `source_size` and `target`.
        spans: Document spans for each `shard` and `slot`. A span places `words` words of a
            `document`, starting at word `first`, at `offset` in the block for one source `epoch`.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled word count (`taken`)."""
        sampled_counts = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        return self.layout.join(sampled_counts, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "document.source",
        )

    def blocks(self) -> DataFrame:
        """Return the `tokens` and `source` for each `shard` and `slot`.

        Only the last block of an epoch can be partial.
        """
        span_list = F.collect_list(
            F.struct("shard", "slot", "offset", "first", "words")
        )
        doc_spans = self.spans.groupBy("document").agg(span_list.alias("spans"))

        def add_span_tokens(words: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField("tokens", _slice_words(words, span)),
            )

        ordered_tokens = F.sort_array(F.collect_list(F.struct("offset", "tokens")))[
            "tokens"
        ]
        return (
            self._with_rows(doc_spans)
            .select(
                "document.source",
                F.inline(bind_once(extract_words(F.col("row.text")), add_span_tokens)),
            )
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(ordered_tokens).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of `docs`, one row per sampled document and epoch.

        Fully sampled documents are unchanged. A document that partly overlaps a block excluded
        from its last epoch keeps only the sampled passages.
        """
        passages = F.sort_array(F.collect_list(F.struct("first", "words"))).alias(
            "passages"
        )
        is_complete = (F.sum("words") == F.max("size")).alias("whole")
        doc_spans = self.spans.groupBy("document", "epoch").agg(passages, is_complete)

        def build_excerpt(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("passages", lambda p: _slice_words(words, p))), ""
            )

        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        text = F.when(~F.col("whole"), bind_once(spaced_words, build_excerpt))
        rows = self._with_rows(doc_spans).select("row", text.alias("text"))
        return apply_text_updates(rows)

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        rows = self.docs.select(_document_key(), F.struct("*").alias("row"))
        return rows.dropDuplicates(["document"]).join(doc_spans, "document")


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix that meets each source's target word count, rounded to the nearest word.

    Args:
        weights: A mapping from source to weight, where missing sources default to 0, or a function
            that takes all sources (sorted by code point, nulls last) and returns their weights.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        _document_key(), "source", word_count.alias("size")
    ).distinct()
    sort_keys = [F.xxhash64("document", F.lit(settings.seed)), F.col("document")]
    with ScratchFolder(spark) as folder:
        # Range boundaries are sampled, so materialize the partitions before reading them twice.
        partitioned_df = doc_sizes.repartitionByRange("source", *sort_keys)
        partitioned_df = folder.store(
            partitioned_df.withColumn("range", F.spark_partition_id())
        )
        schedule, segments = _plan_mix(partitioned_df, weights, settings)
        local_offset = F.sum("size").over(
            Window.partitionBy("stretch").orderBy(*sort_keys)
        ) - F.col("size")
        layout = materialize(
            partitioned_df.select(
                "document", "size", F.struct("range", "source").alias("stretch")
            )
            .join(F.broadcast(segments), "stretch")
            .withColumn("start", F.col("start") + local_offset)
            .drop("stretch")
        )
    return Mix(docs, layout, _fill_slots(layout, schedule))


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over `max_epochs` times a source's size."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    targets = [0.0] * len(sizes)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        target = min(
            remaining_words * nonzero_weights[index] / remaining_weight,
            max_epochs * sizes[index],
        )
        targets[index] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - nonzero_weights[index]
    return targets


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version")).alias(
        "document"
    )


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["first"].cast("int") + 1, span["words"].cast("int"))


def _plan_mix(
    partitioned_df: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[Schedule, DataFrame]:
    """Return the schedule and each segment's start offset within its source.

    A segment (`stretch`) is one source's rows in one range partition. Partitions are ordered by
    source, so the segment count is less than the partition count plus the source count.
    """
    if partitioned_df.select("source").distinct().count() > MAX_SOURCES:
        raise ValueError(f"weights can be given to at most {MAX_SOURCES} sources")
    segment_sizes = partitioned_df.groupBy("range", "source").sum("size").collect()
    size_by_source, start_offsets = Counter(), {}
    for partition_id, source, size in sorted(
        segment_sizes, key=lambda row: row["range"]
    ):
        start_offsets[partition_id, source] = size_by_source[source]
        size_by_source[source] += size
    sources = sorted(size_by_source, key=lambda source: (source is None, source))
    sizes = [size_by_source[source] for source in sources]
    source_weights = (
        weights(sources) if callable(weights) else [weights.get(s, 0) for s in sources]
    )
    targets = allocate_source_targets(
        sizes, source_weights, settings.scale * sum(sizes), settings.max_epochs
    )
    source_metadata = dict(zip(sources, zip(range(len(sources)), sizes, targets)))
    segments = create_literal_df(
        partitioned_df.sparkSession,
        [
            ({"range": n, "source": s}, start, *source_metadata[s])
            for (n, s), start in start_offsets.items()
        ],
        "stretch struct<range: int, source: string>, start long, source_index long, "
        "source_size long, target double",
    )
    quotas = [round(target) for target in targets]
    schedule = Schedule(
        sizes, quotas, settings.block_words, settings.shard_blocks, settings.seed
    )
    return schedule, segments


def _fill_slots(layout: DataFrame, schedule: Schedule) -> DataFrame:
    block_words = schedule.block_words
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_words
    overlapping_blocks = F.sequence(
        *(F.call_function("div", pos, F.lit(block_words)) for pos in (start, end - 1))
    )
    span_start = F.greatest(start, block_start)
    return (
        layout.filter(F.col("size") > 0)
        .withColumn("block", F.explode(overlapping_blocks))
        .join(
            schedule.slots(layout.sparkSession).hint("shuffle_hash"),
            ["source_index", "block"],
        )
        .select(
            "shard",
            "slot",
            "epoch",
            "document",
            "size",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first"),
            (F.least(end, block_start + F.col("length")) - span_start).alias("words"),
        )
        .filter(F.col("words") > 0)
    )
