"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Split SuperMinHash signatures into LSH bands and bucket the documents by band.
3. Verify each document against the smallest one in each of its buckets, using the full sets.
4. Run union-find on the verified edges. A bucket is resolved if it lies in a single component.
5. Apply an exact prefix filter to documents in unresolved buckets, typically ones that share a
   passage. This avoids both capping bucket sizes and generating all pairs in a bucket.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.llm.arrays import (
    iter_rows,
    to_list_array,
    chunk_ranges,
    positions_in_runs,
)
from firstdue.llm.frames import broadcast_or_salted_join, salted_join
from firstdue.llm.minhash import band_keys, build_shingle_sets, super_minhash
from firstdue.llm.runtime import working_space
from firstdue.llm.tally import corpus_totals, read_totals, materialize_blocks
from firstdue.llm.union_find import union_find
from firstdue.llm.words import map_texts
from firstdue.sources.scratch import materialize

SHINGLES_PER_BLOCK = 500_000

_SKETCH_SCHEMA = "struct<size: long, fingerprint: binary, bands: array<long>>"
_PREFIX_ENTRY_SCHEMA = "shingle long, doc_id long, size long, reach long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity for two documents to match, as a percentage.
        bands, band_rows: A pair with similarity s shares no band with a probability of about
            (1 - s ** band_rows) ** bands: 3 in 10 million at 75%, and 1 in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and a `kept` flag.

    The component id is the smallest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. Null or blank text has no shingles and matches nothing. Rows
    with a null id are excluded. Rows with the same id are deduplicated, keeping the text with the
    smallest hash. Long texts are not truncated, other columns are ignored, and empty input produces
    an empty result.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", _text_hash().alias("version")
    )
    with working_space(docs.sparkSession) as result_folder:
        sketch = map_texts(
            "text", partial(_compute_sketches, similarity), _SKETCH_SCHEMA
        )
        sketches = texts.select("doc_id", "version", sketch.alias("sketch"))
        sketches = materialize(
            _first(sketches.select("doc_id", "version", "sketch.*"), "doc_id")
        )
        representatives = materialize(
            _first(sketches.filter(F.col("size") > 0), "fingerprint")
        )
        components = _with_component(
            representatives, _find_components(representatives, texts, similarity)
        )
        joined = salted_join(
            sketches.select("doc_id", "size", "fingerprint"),
            components.select("fingerprint", "component"),
            ["fingerprint"],
            "left",
        )
        component = F.coalesce("component", "doc_id")
        return result_folder.store(
            joined.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. All rows with a null id are kept."""
    kept_ids = near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    unique_docs = docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), _text_hash()).alias("row")
    )
    null_id_docs = docs.filter(F.col("doc_id").isNull())
    return unique_docs.join(kept_ids, "doc_id").select("row.*").union(null_id_docs)


def _text_hash() -> Column:
    return F.xxhash64("text")


def _first(df: DataFrame, key: str) -> DataFrame:
    """Return the first row per key, ordered by the remaining columns from left to right."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's `component`, defaulting to its `doc_id` if the document has no edges."""
    joined = broadcast_or_salted_join(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_components(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each matched `node` among documents with distinct shingle sets."""
    members = representatives.select(
        "doc_id", "version", "size", F.explode("bands").alias("bucket")
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(broadcast_or_salted_join(members, shared_buckets, ["bucket"]))
    candidates = materialize(members.select("doc_id", "version").distinct())
    shingles = map_texts("text", partial(_compute_shingles, similarity), "array<long>")
    sets = materialize(
        broadcast_or_salted_join(texts, candidates, candidates.columns)
        .dropDuplicates(["doc_id"])
        .select("doc_id", shingles.alias("shingles"))
    )

    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("size", "doc_id")).alias("leader")
    )
    leader_pairs = salted_join(members, leaders, ["bucket"]).filter(
        100 * F.col("leader.size") >= similarity.percent * F.col("size")
    )
    components = union_find(
        _confirm(leader_pairs.select("doc_id", "leader.doc_id"), sets, similarity)
    )

    large_bucket_members = _with_component(
        members.filter(F.col("count") > 2), components
    )
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_buckets = (
        large_bucket_members.groupBy("bucket").agg(is_split).filter("is_split")
    )
    unresolved_ids = materialize(
        salted_join(members, split_buckets, ["bucket"]).select("doc_id").distinct()
    )
    if unresolved_ids.isEmpty():
        return components
    return _merge_similar_groups(
        broadcast_or_salted_join(sets, unresolved_ids, ["doc_id"]),
        components,
        similarity,
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(
        pairs.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct()
    )
    joined = pairs
    for side in ("a", "b"):
        joined = salted_join(
            joined, sets.toDF(side, f"set_{side}"), [side], counted=pairs
        )
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    is_similar = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return materialize(joined.filter(is_similar).select("a", "b"))


def _merge_similar_groups(
    sets: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge `components` connected by any similar pair in `sets`, using prefix filtering.

    With shingles sorted by ascending frequency, similar sets have overlapping prefixes (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Shingles from a common passage
    sort last, so they generate no candidates. Only shingles shared by multiple components matter.
    Their documents are first compared with the most promising one (the pivot), and any that remain
    unresolved are then compared pairwise.
    """
    blocks = materialize_blocks(
        sets.mapInArrow(
            _build_shingle_blocks, "doc_ids binary, sizes binary, sets binary"
        )
    )
    shingle_count = blocks.agg(F.sum(F.length("sets"))).first()[0] // 8
    frequencies = corpus_totals(blocks, _count_shingles, shingle_count)
    emit_prefixes = partial(_emit_prefix_entries, similarity.percent)
    entries = materialize(
        blocks.join(frequencies, "block").mapInArrow(
            emit_prefixes, _PREFIX_ENTRY_SCHEMA
        )
    )
    for generate_pairs in (_pairs_with_pivot, _pairs_across_groups):
        entries = _filter_cross_group_entries(entries, components)
        if entries.isEmpty():
            break
        edges = _confirm(generate_pairs(entries), sets, similarity)
        if not edges.isEmpty():
            components = union_find(edges.union(components))
    return components


def _filter_cross_group_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the entries that could still connect two components.

    Adds each shingle's `pivot` entry and `largest` component.
    """
    entries = _with_component(
        entries.select("shingle", "doc_id", "size", "reach"), components
    )
    shingle_stats = (
        entries.groupBy("shingle", "component")
        .agg(F.count("*"), F.min("size"), F.max(_entry_struct()))
        .toDF("shingle", "component", "count", "size", "pivot")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.min("size").alias("least_size"),
            F.max("pivot").alias("pivot"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
        )
        .filter(F.col("groups") > 1)
    )
    has_candidate = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("pivot.reach")
    )
    return materialize(
        broadcast_or_salted_join(
            entries, materialize(shingle_stats), ["shingle"]
        ).filter(has_candidate)
    )


def _entry_struct() -> Column:
    return F.struct("reach", "doc_id", "size", "component")


def _is_candidate_pair(other: Column) -> Column:
    sizes_compatible = (F.col("size") <= other["reach"]) & (
        other["size"] <= F.col("reach")
    )
    return sizes_compatible & (F.col("component") != other["component"])


def _pairs_with_pivot(entries: DataFrame) -> DataFrame:
    return entries.filter(_is_candidate_pair(F.col("pivot"))).select(
        "doc_id", "pivot.doc_id"
    )


def _pairs_across_groups(entries: DataFrame) -> DataFrame:
    non_largest_entries = entries.filter(F.col("component") != F.col("largest"))
    return (
        salted_join(
            entries,
            non_largest_entries.select("shingle", _entry_struct().alias("other")),
            ["shingle"],
        )
        .filter(_is_candidate_pair(F.col("other")))
        .filter(
            (F.col("component") == F.col("largest"))
            | (F.col("doc_id") < F.col("other.doc_id"))
        )
        .select("doc_id", "other.doc_id")
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    keys = band_keys(
        super_minhash(sets, similarity.bands * similarity.band_rows), similarity.bands
    )
    bands = to_list_array(keys.ravel(), np.full(len(keys), similarity.bands))
    fields = [pa.array(sets.sizes), pa.array(sets.fingerprints()), bands]
    return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "bands"])


def _compute_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    return to_list_array(sets.shingles.view(np.int64), sets.sizes)


def _build_shingle_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        for start, end in chunk_ranges(sizes, SHINGLES_PER_BLOCK):
            columns = {
                "doc_ids": batch["doc_id"][start:end].to_numpy(),
                "sizes": sizes[start:end],
                "sets": batch["shingles"][start:end].flatten().to_numpy(),
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in columns.items()}
            )


def _count_shingles(block: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.frombuffer(block["sets"], np.uint64), return_counts=True)


def _emit_prefix_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix shingles that could be a set's first overlap with a similar set.

    `reach` is the maximum size of that other set.
    """
    for block in iter_rows(batches):
        doc_ids, sizes = (
            np.frombuffer(block[name], np.int64) for name in ("doc_ids", "sizes")
        )
        shingles = np.frombuffer(block["sets"], np.uint64)
        frequencies = read_totals(block["totals"])[
            np.unique(shingles, return_inverse=True)[1]
        ]
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        # Sets are already sorted by hash, so this stable sort breaks frequency ties by hash.
        frequency_order = np.lexsort((frequencies, doc_indices))
        size = sizes[doc_indices]
        remaining = sizes[doc_indices] - positions_in_runs(sizes)
        prefix_mask = (frequencies[frequency_order] > 1) & (
            100 * remaining >= percent * size
        )
        columns = {
            "shingle": shingles[frequency_order].view(np.int64),
            "doc_id": doc_ids[doc_indices],
            "size": size,
            "reach": remaining * (100 + percent) // percent - size,
        }
        yield pa.record_batch(
            {name: values[prefix_mask] for name, values in columns.items()}
        )
