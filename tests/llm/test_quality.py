"""Tests for text statistics, adaptive quality rules and the quality classifier."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstdue.llm import frames
from firstdue.llm.quality_classifier import (
    FourierFeatures,
    QualityClassifier,
    fit_classifier,
    fit_isotonic,
    text_statistics,
)
from firstdue.llm.quality_rules import evaluate_quality, filter_by_quality
from firstdue.llm.sketches import RELATIVE_ERROR, estimate_quantiles, build_sketches
from firstdue.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.results import get_initial_plan, collect_sorted_rows

# Text corruption functions, keyed by the quality rule each one should violate.
CORRUPTIONS_BY_RULE = {
    "capitals": str.upper,
    "symbols": lambda text: text.replace(" ", " | "),
    "word_length": lambda text: text.replace("n ", "n")
    .replace("a ", "a")
    .replace("i ", "i"),
    "non_letters": lambda text: text.replace("n", "7")
    .replace("e", "3")
    .replace("r", "2"),
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "<é>", " ", " ", " ", "\n", "\r\n", "\t"]
    borderline_texts = [
        f"a b c d e {' '.join(map(str, range(gap)))} a b c d e" for gap in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *borderline_texts,
        "x " * 5,
        "x " * 6,
        generate_text(rng, 50_000),
        generate_text(rng, 9_000) * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(100)]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)))
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(quality_df.select("doc_id", *columns)) == expected
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    df = spark.range(1, 10_001).selectExpr("id", "0 AS whole", "id % 7 AS part")
    sketches = build_sketches(
        df, ["whole", "part"], {"up": F.col("id"), "down": 10 / F.col("id")}
    )
    [(_, row_count, actual)] = estimate_quantiles(
        sketches, ["whole"], [0.25, 1.0]
    ).collect()
    assert row_count == 10_000
    expected = [2500, 10_000, 10 / 7501, 10]
    assert actual["up"] + actual["down"] == pytest.approx(expected, rel=RELATIVE_ERROR)


def test_thresholds_are_per_source_with_language_fallback(spark):
    rng = random.Random(1)

    def make_rows(count, transform, lang, source):
        return [
            (transform(generate_text(rng, rng.randint(150, 300))), lang, source)
            for _ in range(count)
        ]

    bad_rows = [
        row
        for corrupt in CORRUPTIONS_BY_RULE.values()
        for row in make_rows(1, corrupt, "en", "web")
    ]
    bad_rows += make_rows(2, str.upper, "en", "small") + make_rows(
        2, str.upper, "rare", None
    )
    valid_rows = make_rows(120, str, "en", "web") + make_rows(
        30, CORRUPTIONS_BY_RULE["symbols"], None, "tables"
    )
    valid_rows += make_rows(2, CORRUPTIONS_BY_RULE["symbols"], None, "small") + [
        (generate_text(rng, 10), "en", "web")
    ]
    quality_df = evaluate_quality(
        documents(spark, [(n, *row) for n, row in enumerate(bad_rows + valid_rows)])
    )
    rejected = collect_sorted_rows(
        quality_df.where("NOT kept").select("doc_id", "failed_rules")
    )
    assert [doc_id for doc_id, _ in rejected] == list(range(len(bad_rows)))
    assert all(
        rule in failed_rules
        for rule, (_, failed_rules) in zip(CORRUPTIONS_BY_RULE, rejected)
    )


def test_filter_preserves_valid_rows_without_python_udfs(spark):
    text = generate_text(random.Random(2), 80)
    valid_rows = [(None, text, None, None), (1, text), (1, text)]
    filtered_df = filter_by_quality(documents(spark, [*valid_rows, (2, None), (3, "")]))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, valid_rows)
    )
    assert not any(
        keyword in get_initial_plan(filtered_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_filter_evaluates_identical_text_separately_per_source(spark):
    rng = random.Random(3)
    texts = [*(generate_text(rng, 60) for _ in range(80)), generate_text(rng, 5), None]
    # Uppercase text is normal in one source and an outlier in the other; one text appears in both.
    uppercase_rows = [
        (1000 + n, generate_text(rng, 60).upper(), "en", "telex") for n in range(40)
    ]
    docs = documents(
        spark, [*enumerate(texts), *uppercase_rows, (2000, uppercase_rows[0][1])]
    )
    retained_ids = [
        doc_id for (doc_id,) in filter_by_quality(docs).select("doc_id").collect()
    ]
    assert sorted(retained_ids) == [*range(80), *range(1000, 1040)]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 4000))
    )
    features = feature_map(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_regression_pools_violators_and_ties():
    knots, probabilities = fit_isotonic(
        [(0, 0, 2), (1, 1, 1), (2, 1, 3), (3, 2, 2), (5, 2, 2)]
    )
    assert (knots.tolist(), probabilities.tolist()) == (
        [0, 1, 2, 3, 5],
        [0, 0.5, 0.5, 1, 1],
    )


def test_classifier_is_calibrated_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_PARTIAL_SUM", 200)
    monkeypatch.setattr(frames, "PARTIAL_SUMS_PER_TASK", 2)
    rng = random.Random(3)
    transforms = [str] * 4 + list(CORRUPTIONS_BY_RULE.values())
    texts = [
        transforms[n % 8](generate_text(rng, rng.randint(60, 200))) for n in range(1200)
    ]
    edge_cases = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    ]
    statistics = materialize(
        text_statistics(documents(spark, [*enumerate(texts), *edge_cases]), "doc_id")
    )
    doc_id = F.col("doc_id")
    # Add label noise: mark a fifth of the clean texts as low quality and leave a few texts unlabelled.
    label = F.when(doc_id % 49 > 0, ((doc_id % 8 < 4) & (doc_id % 5 > 0)).cast("int"))
    fitted = fit_classifier(statistics.where(doc_id < 900).withColumn("label", label))
    restored = QualityClassifier.from_json(fitted.to_json())
    scores = statistics.select("doc_id", restored.score("statistics")).collect()
    assert len(scores) == len(texts) + len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    held_out = [(n % 8 < 4, score) for n, score in scores if n and n >= 900]
    assert np.mean([is_clean == (score > 0.5) for is_clean, score in held_out]) > 0.97
    assert np.mean(
        [score for is_clean, score in held_out if is_clean]
    ) == pytest.approx(0.8, abs=0.06)


def test_score_defaults_to_half_without_training_data(spark):
    statistics = text_statistics(documents(spark, [(1, "a text")]), "doc_id")
    classifier = fit_classifier(statistics.withColumn("label", F.lit(1)).limit(0))
    assert statistics.select(classifier.score("statistics")).collect() == [(0.5,)]
