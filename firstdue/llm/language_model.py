"""Score documents with an n-gram model trained on the corpus itself.

The model retains every training n-gram, so it grows with the corpus and is never collected on one
machine. Documents are tokenized once into blocks. Each block is joined with the corpus counts of
its own n-grams, which are compiled into the part of the backoff automaton needed to score its
texts. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.llm import arrays
from firstdue.llm.automaton import BackoffAutomaton, Ngrams
from firstdue.llm.runtime import working_space
from firstdue.llm.tally import corpus_totals, read_totals, materialize_blocks
from firstdue.llm.words import (
    hash_strings,
    split_words,
    sanitize_text,
    text_chunk_ranges,
)

# BOS and EOS tokens. They contain spaces, so they cannot collide with a real word.
_BOUNDARY_TOKENS = ["begin of text", "end of text"]
_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, "
    "tokens binary, n_words long, n_tokens long, train_tokens long"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Configuration for an n-gram model with count-dependent Jelinek-Mercer smoothing.

    A context seen c times reserves `strength * c ** growth` pseudo-counts for the next shorter
    context. Frequent contexts get more weight, but always keep some probability for unseen words.
    Unigrams use add-one smoothing, with one extra class for all out-of-vocabulary (OOV) words.

    Attributes:
        block_bytes: Bytes of text that a task compiles and scores at a time. Larger blocks reduce
            shuffle volume, but each needs about 40 times its size in memory.
    """

    order: int = 3
    strength: float = 20.0
    growth: float = 0.7
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.order < 1 or self.strength <= 0:
            raise ValueError("the order and the strength must be positive")

    def reserve(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the pseudo-counts that each context reserves for backoff."""
        return self.strength * context_counts**self.growth


def score_texts(
    docs_df: DataFrame, train: Column, model: NgramModel = NgramModel()
) -> DataFrame:
    """Train on the rows where `train` is true, and score the `text` of every row.

    Tokens are the ASCII-lowercased words followed by one EOS token. The result has `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10
    probability under the unigram model (`base_score`) and the full model (`score`), and
    `perplexity`. To score one corpus with a model trained on another, pass their union.

    Null or blank text yields only the EOS token. A null `train` is treated as false. Every row is
    scored, including those with null or duplicate IDs, and rows are not deduplicated. With no
    training data, all words map to the OOV class and score 0. Long texts are not truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train, F.lit(False)).alias("train"),
        sanitize_text("text").alias("text"),
    )
    with working_space(docs_df.sparkSession) as workspace:
        blocks_df = materialize_blocks(
            texts_df.mapInArrow(partial(_tokenise, model.block_bytes), _BLOCK_SCHEMA)
        )
        sizes = blocks_df.agg(
            F.sum("n_words"), F.sum("n_tokens"), F.sum("train_tokens")
        ).first()
        num_words, num_tokens, train_tokens = (size or 0 for size in sizes)
        counts_by_order = {
            order: corpus_totals(
                blocks_df,
                partial(_count_ngrams, order),
                num_words if order == 1 else num_tokens,
            )
            for order in range(1, model.order + 1)
        }
        # The BOS token is counted but never predicted, so its class is reused for OOV words.
        classes = counts_by_order[1].agg(F.sum("distinct_keys")).first()[0] or 1
        for order, totals_df in counts_by_order.items():
            totals_df = totals_df.select(
                "block", F.col("totals").alias(f"totals_{order}")
            )
            blocks_df = blocks_df.join(totals_df, "block", "left")
        scores_df = blocks_df.mapInArrow(
            partial(_score, model, train_tokens, classes), _SCORES_SCHEMA
        )
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return workspace.store(scores_df.withColumn("perplexity", perplexity))


class _TokenBlock:
    """Texts as a flat array of indices into a sorted vocabulary of hashes, including BOS/EOS."""

    def __init__(self, row: dict[str, Any]) -> None:
        self.lengths = np.array(row["lengths"])
        self.trains = np.array(row["trains"])
        self.vocabulary = arrays.decompress_ints(row["vocabulary"], np.uint64)
        self.tokens = arrays.decompress_ints(row["tokens"], np.int32)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram keys, and each occurrence's end position and key index."""
        end_positions = np.flatnonzero(
            arrays.positions_in_runs(self.lengths) >= order - 1
        )
        if order == 1:
            return self.vocabulary, end_positions, self.tokens
        keys = hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            keys = arrays.mix64(np.roll(keys, 1)) + hashes
        distinct_keys, ngram_ids = np.unique(keys[end_positions], return_inverse=True)
        return distinct_keys, end_positions, ngram_ids

    def longer_ngrams(self, higher_order_counts: list[np.ndarray]) -> Iterator[Ngrams]:
        """Yield the n-grams of order 2 and above, given the corpus counts for each order."""
        lower_order_ids = self.tokens
        for order, counts in enumerate(higher_order_counts, start=2):
            keys, end_positions, ngram_ids = self.ngrams(order)
            end_by_id = np.zeros(len(keys), np.int64)
            end_by_id[ngram_ids] = end_positions
            yield Ngrams(
                lower_order_ids[end_by_id - 1],
                lower_order_ids[end_by_id],
                self.tokens[end_by_id],
                counts,
            )
            lower_order_ids = np.zeros_like(self.tokens)
            lower_order_ids[end_positions] = ngram_ids


def _tokenise(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_chunk_ranges(batch["text"], block_bytes):
            docs = batch[start:end]
            words = split_words(pc.ascii_lower(docs["text"]))
            hashes = np.append(
                hash_strings(words.vocabulary), hash_strings(pa.array(_BOUNDARY_TOKENS))
            )
            vocabulary, token_ids = np.unique(hashes, return_inverse=True)
            boundaries = np.repeat(arrays.lengths_to_offsets(words.lengths), 2)[1:-1]
            tokens = np.insert(
                token_ids[words.indices], boundaries, np.tile(token_ids[-2:], len(docs))
            )
            is_train = docs["train"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [docs["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "trains": [is_train],
                    "lengths": [words.lengths + len(_BOUNDARY_TOKENS)],
                    "vocabulary": [arrays.compress_ints(vocabulary)],
                    "tokens": [arrays.compress_ints(tokens.astype(np.int32))],
                    "n_words": [len(vocabulary)],
                    "n_tokens": [len(tokens)],
                    "train_tokens": [int((words.lengths[is_train] + 1).sum())],
                }
            )


def _count_ngrams(order: int, row: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    block = _TokenBlock(row)
    keys, end_positions, ngram_ids = block.ngrams(order)
    is_train = np.repeat(block.trains, block.lengths)[end_positions]
    return keys, np.bincount(ngram_ids[is_train], minlength=len(keys))


def _score(
    model: NgramModel,
    train_tokens: int,
    classes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def score_block(row: dict[str, Any]) -> pa.RecordBatch:
        block = _TokenBlock(row)
        unigram_counts, *higher_order_counts = (
            read_totals(row[f"totals_{n}"]) for n in range(1, model.order + 1)
        )
        unigram_probs = (unigram_counts + 1) / (train_tokens + classes)
        automaton = BackoffAutomaton.build(
            model.order,
            unigram_counts,
            unigram_probs,
            block.longer_ngrams(higher_order_counts),
            model.reserve,
        )
        is_predicted = arrays.positions_in_runs(block.lengths) > 0
        lengths = block.lengths - 1
        tokens = block.tokens[is_predicted]
        log_probs = automaton.traverse(block.tokens)[is_predicted]
        return pa.record_batch(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": ~block.trains,
                "n_tokens": lengths,
                "n_known": arrays.run_sums((unigram_counts > 0)[tokens], lengths),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": arrays.run_sums(
                    np.log10(unigram_probs)[tokens], lengths, float
                ),
                "score": arrays.run_sums(log_probs, lengths, float),
            }
        )

    return map(score_block, arrays.iter_rows(batches))
