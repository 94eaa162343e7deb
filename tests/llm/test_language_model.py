"""Tests comparing the backoff automaton's scores with a recursive reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstdue.llm import tally
from firstdue.llm.automaton import BackoffAutomaton, Ngrams
from firstdue.llm.language_model import NgramModel, score_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words

BEGIN, END = " begin", " end"


def reference_scores(rows, model):
    """Yield (held out, tokens, known tokens, training tokens, unigram score, score) per row."""
    sequences = [[BEGIN, *split_words(text, lower=True), END] for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    counts = Counter(
        tuple(tokens[start : start + order])
        for tokens, is_train in zip(sequences, train_mask)
        for order in range(1, model.order + 1)
        for start in range(is_train * (len(tokens) - order + 1))
    )
    unigrams = {
        ngram: count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (BEGIN,)
    }
    total = sum(unigrams.values())

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + len(unigrams) + 1)
        if not (context_count := counts[ngram[:-1]]):
            return probability(ngram[1:])
        backoff_mass = model.strength * context_count**model.growth
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def score(tokens, order):
        ends = range(2, len(tokens) + 1)
        return sum(
            log10(probability(tuple(tokens[max(0, end - order) : end]))) for end in ends
        )

    for tokens, is_train in zip(sequences, train_mask):
        num_known = sum((token,) in unigrams for token in tokens)
        yield not is_train, len(tokens) - 1, num_known, total, score(tokens, 1), score(
            tokens, model.order
        )


@pytest.mark.parametrize(("order", "region"), [(1, 1000), (3, 2), (4, 1000)])
def test_scores_match_reference_across_blocks_and_shards(
    spark, monkeypatch, order, region
):
    monkeypatch.setattr(tally, "BLOCKS_PER_REGION", region)
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 5000)
    rng = random.Random(order)

    def sample_text(num_words):
        return " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(num_words))

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        sample_text(20_000),
        *(sample_text(rng.randrange(60)) for _ in range(120)),
    ]
    rows = [(None, "w1 w2 unseen"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    model = NgramModel(order, strength=1.5, block_bytes=4000)
    actual = score_texts(documents(spark, rows), F.col("doc_id") % 3 > 0, model)
    actual = actual.orderBy("doc_id").drop("doc_id", "perplexity").collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(r) for r in reference_scores(rows, model)
    ]


def test_probabilities_sum_to_one_in_every_state():
    # The text "a a b" with its boundary markers uses token IDs 0 to 3; ID 4 is out of vocabulary.
    bigrams = Ngrams(
        *np.array([[0, 1, 1, 2, 2], [1, 1, 2, 3, 4], [1, 1, 2, 3, 4], [1, 1, 1, 1, 0]])
    )
    trigrams = Ngrams(*np.array([[0, 1, 2], [1, 2, 3], [1, 2, 3], [1, 1, 1]]))
    counts = np.array([1, 2, 1, 1, 0])
    probabilities = np.array([8, 3, 2, 2, 1]) / 8
    automaton = BackoffAutomaton.build(
        3, counts, probabilities, [bigrams, trigrams], np.sqrt
    )
    for context in ([0], [0, 1], [0, 1, 1], [0, 1, 2], [0, 2, 4], [0, 4, 1]):
        log_probs = [
            automaton.traverse(np.array([*context, token]))[-1]
            for token in (1, 2, 3, 4)
        ]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_training_set(spark, rows):
    actual = score_texts(documents(spark, rows), F.lit(None).cast("boolean"))
    assert sorted(actual.collect()) == [
        (doc_id, True, 1, 0, 0, 0, 0, 1) for doc_id, _ in rows
    ]
