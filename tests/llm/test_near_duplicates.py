"""Tests comparing MinHash signatures and near-duplicate clusters with brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from firstdue.llm import frames, near_duplicates, tally
from firstdue.llm.arrays import mix64
from firstdue.llm.minhash import ShingleSets, build_shingle_sets, super_minhash
from firstdue.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from firstdue.llm.runtime import prepare_workers
from firstdue.llm.union_find import union_find
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.results import collect_sorted_rows


def shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def apply_random_edits(rng, text, num_edits):
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def numbers(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *[base_text.upper()] * 30,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(60)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(8, 60))}"
            for _ in range(60)
        ),
        *(numbers("chain", start, start + 74) for start in range(0, 300, 10)),
        *(numbers("at", 0, end) for end in (79, 104)),
        *(numbers("below", 0, end) for end in (78, 104)),
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    rng.shuffle(corpus)
    return corpus


def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    texts = [text or "" for text in texts[:80] + EDGE_CASE_TEXTS]
    sets = build_shingle_sets(pa.array(texts), 5)
    hashed = [set(part) for part in np.split(sets.shingles, np.cumsum(sets.sizes)[:-1])]
    expected = [shingles(text) for text in texts]
    assert sets.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a, b in pairwise(hashed)] == [
        len(a & b) for a, b in pairwise(expected)
    ]


def test_early_stopping_matches_full_shuffle_signature():
    num_slots, sizes = 24, np.array([1, 0, 2, 7, 300])
    elements = mix64(np.arange(sizes.sum(), dtype=np.uint64))
    expected = np.full((len(sizes), num_slots), 2**64 - 1, np.uint64)
    for set_id, state in zip(np.repeat(range(len(sizes)), sizes), elements[:, None]):
        order = list(range(num_slots))
        for step in range(num_slots):
            state = mix64(state)
            high, low = divmod(int(state[0]), 2**32)
            swap_index = step + (low * (num_slots - step) >> 32)
            order[step], order[swap_index] = order[swap_index], order[step]
            expected[set_id, order[step]] = min(
                expected[set_id, order[step]], step << 32 | high
            )
    assert (super_minhash(ShingleSets(elements, sizes), num_slots) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    num_slots, num_trials = 128, 600
    unions = mix64(np.arange(num_trials * 40, dtype=np.uint64)).reshape(num_trials, 40)
    left_signatures, right_signatures = (
        super_minhash(ShingleSets(subsets.ravel(), np.full(num_trials, 30)), num_slots)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / num_slots)


@pytest.mark.parametrize("links_per_task", [1000, 150])
def test_union_find_with_single_and_multiple_tasks(spark, links_per_task):
    prepare_workers(spark)
    edges = [
        *pairwise(random.Random(0).sample(range(200), 200)),
        *((-1, -n) for n in range(2, 99)),
    ]
    actual = union_find(
        spark.createDataFrame(edges, "a long, b long").coalesce(1), links_per_task
    )
    assert collect_sorted_rows(actual) == [
        (node, 0 if node >= 0 else -98) for node in range(-98, 200)
    ]


def test_groups_match_brute_force_clusters(spark, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_clusters(texts)


def test_finds_duplicates_that_do_not_match_bucket_representatives(spark, monkeypatch):
    """Each shingle is also added as its own document, so no bucket representative has a match."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 500)
    rng = random.Random(1)
    base_text = numbers("w", 0, 90)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(25)]
    texts += [numbers("chain", start, start + 39) for start in range(0, 60, 5)]
    texts += [
        " ".join(shingle) for shingle in sorted(set().union(*map(shingles, texts)))
    ]
    monkeypatch.setattr(
        near_duplicates, "_confirm", confirm_spy := Mock(wraps=near_duplicates._confirm)
    )
    actual = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(band_rows=1)
    )
    assert collect_sorted_rows(actual) == brute_force_clusters(texts)
    assert confirm_spy.call_count == 3


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [(2, "a b"), (1, "A  B"), (1, "A  B"), (3, None), (4, None), (None, "a b")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[5],
        rows[1],
        rows[3],
        rows[4],
    ]
