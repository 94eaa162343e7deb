"""Classify strings as random or ordinary identifiers using two character-level Markov models."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.llm.arrays import positions_in_runs, run_sums
from firstdue.llm.frames import hash_sample, sum_over_partitions
from firstdue.llm.runtime import prepare_workers
from firstdue.llm.words import map_texts
from firstdue.sources.scratch import ScratchFolder

ALPHABET = string.ascii_letters + string.digits + "+/_-"
CONTEXT_LENGTH = 2
SAMPLES_PER_DOCUMENT = 20

# Symbol 0 represents both start-of-string padding and any character outside the alphabet.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_PLAIN_WORD_PATTERN = re.compile(r"\b[A-Z]?[a-z]{2,30}\b")

# Alphabets commonly used to encode keys, tokens and digests.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in source code identifiers, to supplement corpora that contain little code.
_CODE_WORDS = """
    abstract account adapter address application array async backup balance buffer builder cache
    callback channel check child client column config connection content context controller count
    create current customer data default delete description development directory display document
    download element empty error event exception execute export factory field file filter find
    format function get global group handler header height http image implementation index
    information initialize input instance international item java json key keyboard layout length
    library list listener load manager max message method model module name network next number
    object offset option output package page parse path payment pool position process product
    property provider proxy public query queue quick read request resource response result retry
    schema search server service session set size source status stream string support system table
    target template test thread timeout transaction type update user utils validate value version
    view width window with worker wrapper write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each character given its context."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 20.0) -> RandomnessModel:
        """Fit the model by counting transitions in samples with `text` and `is_random` columns.

        Each context is smoothed with `smoothing` pseudo-counts from the next shorter context.
        Samples with nulls are dropped and duplicates are kept. With no samples, all ratios are 0.
        """
        prepare_workers(samples.sparkSession)
        shape = (2, *[_NUM_SYMBOLS] * (CONTEXT_LENGTH + 1))

        def count_transitions(batch: pa.RecordBatch) -> np.ndarray:
            indices, lengths = _transition_indices(batch["text"].to_pylist())
            labels = np.repeat(
                batch["is_random"].to_numpy(zero_copy_only=False), lengths
            )
            size = np.prod(shape)
            return np.bincount(labels * (size // 2) + indices, minlength=size).reshape(
                shape
            )

        with ScratchFolder(samples.sparkSession) as scratch:
            samples = scratch.store(samples.select("text", "is_random").dropna())
            counts = sum_over_partitions(samples, count_transitions, shape)
        p_ordinary, p_random = (_smoothed_probabilities(c, smoothing) for c in counts)
        return cls(np.log2(p_random / p_ordinary).astype(np.float32).ravel())

    def evidence(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log-likelihood ratio in bits. Positive means more likely random."""
        indices, lengths = _transition_indices(strings)
        return run_sums(self.log_ratios[indices], lengths, float)


def bootstrap_samples(docs: DataFrame, sample_documents: int = 2000) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus: identifiers and random keys.

    Identifiers draw on the corpus's own words. Up to `sample_documents` documents each produce
    `SAMPLES_PER_DOCUMENT` samples per label, determined solely by the document's text.
    """
    samples_type = pa.list_(
        pa.struct([("text", pa.string()), ("is_random", pa.bool_())])
    )

    def generate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_samples(text) for text in texts.to_pylist()], samples_type
        )

    samples = map_texts(
        "text", generate_batch, "array<struct<text: string, is_random: boolean>>"
    )
    sampled_docs = hash_sample(docs.select("text"), sample_documents)
    return sampled_docs.select(samples.alias("samples")).select(
        F.inline_outer("samples")
    )


def _transition_indices(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat table index of each (context, character) pair, and each string's length."""
    lengths = np.array([len(text) for text in strings], np.int64)
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("".join(strings).encode("ascii", "replace"), np.uint8)
    ]
    indices = symbols.copy()
    positions = positions_in_runs(lengths)
    for lag in range(1, CONTEXT_LENGTH + 1):
        indices += (
            np.where(positions >= lag, np.roll(symbols, lag), 0) * _NUM_SYMBOLS**lag
        )
    return indices, lengths


def _smoothed_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the distribution of the last axis given the context axes (oldest character first)."""
    prior = (
        _smoothed_probabilities(counts.sum(axis=0), smoothing)
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    return (counts + smoothing * prior) / (
        counts.sum(axis=-1, keepdims=True) + smoothing
    )


def _generate_samples(text: str) -> list[tuple[str, bool]]:
    rng = random.Random(text)
    doc_words = _PLAIN_WORD_PATTERN.findall(text)
    samples = []
    for _ in range(SAMPLES_PER_DOCUMENT):
        words = doc_words if doc_words and rng.random() < 0.7 else _CODE_WORDS
        key = rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48))
        samples += [(_generate_identifier(rng, words), False), ("".join(key), True)]
    return samples


def _generate_identifier(rng: random.Random, words: Sequence[str]) -> str:
    """Join a few words in a common naming style, sometimes with a number, date or filler run."""
    case = rng.choice([str.lower, str.lower, str.capitalize, str.capitalize, str.upper])
    parts = [case(word) for word in rng.choices(words, k=rng.randint(2, 5))]
    if case is str.capitalize and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    if rng.random() < 0.25:
        date = [rng.randint(1990, 2040), rng.randint(1, 12), rng.randint(1, 31)]
        number = [rng.choice(["", "v"]) + str(rng.randrange(130))]
        position = rng.randint(1, len(parts))
        parts[position:position] = rng.choice(
            [number, number, [f"{part:02}" for part in date]]
        )
    if rng.random() < 0.05:
        filler = rng.choice(rng.choice(["-_/+xX0A", ALPHABET]))
        parts[rng.randrange(2) :] = [filler * rng.randint(8, 32)]
    separators = rng.choice([[""], [""], [""], ["_"], ["-"], ["/", "/", "_", "-"]])
    return parts[0] + "".join(rng.choice(separators) + part for part in parts[1:])
