"""Tests that source mixing meets its targets, produces valid blocks and is deterministic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firstdue.llm.mix_schedule import Schedule, permute
from firstdue.llm.mixing import MixSettings, mix_sources, allocate_source_targets
from firstdue.llm.queries import rotating_weights
from tests.llm.corpus import documents, split_words
from tests.support.results import collect_sorted_rows

SETTINGS = MixSettings(block_words=16, shard_blocks=10)


def make_numbered_text(doc_id, num_words):
    return "  ".join(f"{doc_id}.{index}" for index in range(num_words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["a"] * 3 + ["B"] * 40 + ["é"] * 30 + [None] * 20
    base_rows = [
        (n, make_numbered_text(n, rng.randint(1, 60)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (100, None, None, "a"),
        (101, " ", "en", "mute"),
        (None, make_numbered_text(None, 9), "en", "B"),
    ]
    return [
        *base_rows,
        *edge_cases,
        base_rows[0],
        (102, make_numbered_text(102, 5000), "en", "é"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), rotating_weights, SETTINGS)


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_source_targets([10, 90, 900], [5, 2, 1], 1000, 3) == [30, 270, 700]
    assert allocate_source_targets([500, 500, 0, 7], [3, 1, 9, 0], 1000, 3) == [
        750,
        250,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="weight"):
        allocate_source_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    permuted = [
        permute(indices, sizes, np.full(size, key, np.uint64)).tolist()
        for key in (1, 2)
    ]
    assert sorted(permuted[0]) == sorted(permuted[1]) == list(range(size))
    assert permuted[0] != permuted[1] or size < 4


def test_shards_are_full_and_source_counts_have_multinomial_variance():
    schedule = Schedule([80_000, 7_003], [60_000, 20_000], 4, 100, seed=0)
    slots = pa.Table.from_batches(
        map(schedule.slots_of, range(schedule.shards))
    ).to_pandas()
    assert slots.groupby("source_index")["length"].sum().tolist() == [60_000, 20_000]
    assert not slots.duplicated(["shard", "slot"]).any()
    assert not slots.duplicated(["source_index", "epoch", "block"]).any()
    per_shard = slots.groupby("shard")["source_index"].agg(["sum", "size"])[:-1]
    assert set(per_shard["size"]) == {100}
    assert per_shard["sum"].var() == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_sampled_word_counts_match_source_targets(rows, report):
    sizes = {row[0]: len(split_words(row[1])) for row in rows}
    assert (
        len(report) == len(sizes) and {row.doc_id: row.size for row in report} == sizes
    )
    source_order = ["B", "a", "mute", "é", None]
    groups = [
        [row for row in report if row.source == source] for source in source_order
    ]
    totals = [sum(row.size for row in group) for group in groups]
    targets = allocate_source_targets(totals, [5, 2, 1, 5, 2], sum(totals), 3)
    for group, total, target in zip(groups, totals, targets):
        assert {(row.source_size, row.target) for row in group} == {(total, target)}
        assert sum(row.taken for row in group) == round(target)
    assert all(row.taken <= 3 * row.size for row in report)


def test_block_and_document_word_counts_match_report(spark, rows, mix, report):
    blocks, mixed_docs = mix.blocks().collect(), mix.documents()
    assert mixed_docs.dtypes == documents(spark, rows).dtypes
    mixed_docs = mixed_docs.collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        word for row in mixed_docs for word in split_words(row.text)
    )
    words_per_doc = Counter(word.split(".")[0] for word in token_counts.elements())
    assert words_per_doc == {str(row.doc_id): row.taken for row in report if row.taken}
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != SETTINGS.block_words
    )
    assert max(partial_block_counts.values()) <= SETTINGS.max_epochs
    assert all(
        row.n_chars == len(row.text) and row.size == "theirs" for row in mixed_docs
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, mix):
    reordered_mix = mix_sources(
        documents(spark, rows[::-1], partitions=1), rotating_weights, SETTINGS
    )
    assert collect_sorted_rows(reordered_mix.report()) == collect_sorted_rows(
        mix.report()
    )


def test_empty_table(spark):
    mix = mix_sources(documents(spark, []), {"web": 1})
    assert mix.report().isEmpty() and mix.blocks().isEmpty()
