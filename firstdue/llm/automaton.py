"""A smoothed n-gram model as a weighted automaton with failure arcs.

Each context seen in training is a state, and each n-gram is an arc from its context. A word without
an arc follows the failure arc to the next shorter context and adds that arc's backoff weight
(Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models").
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT_STATE = 0
TOKENS_PER_LANE = 128


class Ngrams(NamedTuple):
    """Distinct n-grams of a single order greater than 1, with their training `counts`.

    `contexts` and `suffixes` index into the (n-1)-grams, identifying each n-gram with its last or
    first word removed, respectively.
    """

    contexts: np.ndarray
    suffixes: np.ndarray
    last_words: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff automaton with log10 weights and arcs keyed by `state * words + word`."""

    order: int
    words: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        order: int,
        unigram_counts: np.ndarray,
        unigram_probabilities: np.ndarray,
        higher_order_ngrams: Iterable[Ngrams],
        smoothing_fn: Callable[[np.ndarray], np.ndarray],
    ) -> BackoffAutomaton:
        """Compile n-gram counts into an automaton.

        Uses P(w | h) = (c(hw) + r P(w | shorter h)) / (c(h) + r), with r = `smoothing_fn(c(h))`.
        The root has an arc for every word, so backoff always terminates. `higher_order_ngrams`
        supplies the n-grams of orders 2 to `order`.
        """
        vocab_size = len(unigram_counts)
        arcs = []
        failure_arcs = [(np.zeros(1), np.full(1, ROOT_STATE))]

        def add_states(
            ngram_order: int, counts: np.ndarray, backoff_states: np.ndarray
        ) -> np.ndarray:
            """Return each n-gram's target: a new state for a context, else its backoff state."""
            is_context = (counts > 0) & (ngram_order < order)
            next_state_id = sum(len(weights) for weights, _ in failure_arcs)
            context_counts = counts[is_context]
            failure_arcs.append(
                (
                    -np.log10(1 + context_counts / smoothing_fn(context_counts)),
                    backoff_states[is_context],
                )
            )
            return np.where(
                is_context, next_state_id + np.cumsum(is_context) - 1, backoff_states
            )

        counts, probabilities = unigram_counts, unigram_probabilities
        states = add_states(1, counts, np.full(vocab_size, ROOT_STATE))
        arcs.append((np.arange(vocab_size), np.log10(probabilities), states))
        for ngram_order, ngrams in enumerate(higher_order_ngrams, start=2):
            pseudo_counts = smoothing_fn(np.maximum(counts, 1))[ngrams.contexts]
            smoothed_counts = (
                ngrams.counts + pseudo_counts * probabilities[ngrams.suffixes]
            )
            probabilities = smoothed_counts / (counts[ngrams.contexts] + pseudo_counts)
            arc_keys = states[ngrams.contexts] * vocab_size + ngrams.last_words
            counts, is_seen = ngrams.counts, ngrams.counts > 0
            states = add_states(ngram_order, counts, states[ngrams.suffixes])
            arcs.append(
                (arc_keys[is_seen], np.log10(probabilities[is_seen]), states[is_seen])
            )
        arc_keys, weights, targets = map(np.concatenate, zip(*arcs))
        return cls(
            order,
            vocab_size,
            pd.Index(arc_keys),
            weights,
            targets,
            *map(np.concatenate, zip(*failure_arcs)),
        )

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and log-probabilities."""
        states, log_probs = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(
                states[pending] * self.words + word_ids[pending]
            )
            has_arc = arc_indices >= 0
            matched = pending[has_arc]
            arc_indices = arc_indices[has_arc]
            pending = pending[~has_arc]
            log_probs[matched] += self.arc_weights[arc_indices]
            states[matched] = self.arc_targets[arc_indices]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given the preceding tokens.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last
        `order - 1` tokens, so starting each lane that many tokens early recovers the exact state.
        """
        lane_starts = np.arange(0, len(tokens), TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT_STATE)
        log_probs = np.zeros(len(tokens))
        for offset in range(1 - self.order, min(TOKENS_PER_LANE, len(tokens))):
            positions = lane_starts + offset
            is_active = (positions >= 0) & (positions < len(tokens))
            states[is_active], step_log_probs = self.step(
                states[is_active], tokens[positions[is_active]]
            )
            if offset >= 0:
                log_probs[positions[is_active]] = step_log_probs
        return log_probs
