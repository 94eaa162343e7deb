"""Vectorized shingling and SuperMinHash signatures for batches of texts.

SuperMinHash (Ertl, 2017) gives each element its own random permutation of the signature slots and
draws a candidate value between j and j + 1 for its j-th slot. Each slot keeps the minimum. One
element is unlikely to supply the minimum for several slots, so the variance is lower than with
independent MinHash. Once all slots of a set are filled, no later candidate can be smaller, so a set
costs about one step per element instead of one per element and slot.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstdue.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    positions_in_runs,
    run_sums,
    mix64,
)
from firstdue.llm.words import hash_strings, split_words

_EMPTY_SLOT = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Concatenated sets of sorted 64-bit `shingles`, with each set's length in `sizes`."""

    shingles: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set, used to identify identical sets."""
        hash_arrays = (self.shingles, mix64(self.shingles))
        sums = [run_sums(hashes, self.sizes, np.uint64) for hashes in hash_arrays]
        return [pair.tobytes() for pair in np.column_stack(sums)]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's distinct shingles of `shingle_size` ASCII-lowercased words.

    A non-blank text with fewer words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.lengths + shingle_size - 1)

    def get_padded_indices(counts: np.ndarray) -> np.ndarray:
        return np.repeat(padded_offsets[:-1], counts) + positions_in_runs(counts)

    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[get_padded_indices(words.lengths)] = hash_strings(words.vocabulary)[
        words.indices
    ]
    window_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]
    counts = np.minimum(words.lengths, np.maximum(words.lengths - shingle_size + 1, 1))
    shingles = mix64(window_hashes[get_padded_indices(counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_first_occurrence], run_sums(is_first_occurrence, counts)
    )


def super_minhash(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` values for each set.

    The fraction of matching slots in two signatures estimates their sets' Jaccard similarity.

    All elements run their Fisher-Yates shuffles in lockstep. Most stop after a step or two, so each
    shuffle is stored as a list of swaps rather than a full permutation.
    """
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY_SLOT)
    rng_states = sets.shingles
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    active_sets = np.flatnonzero(sets.sizes)
    is_active = sets.sizes > 0
    # Per step and element: the swap position, and step * num_slots + the slot moved there.
    swap_positions = swap_values = np.zeros((0, len(rng_states)), np.int32)

    def get_slot(position: np.ndarray | int) -> np.ndarray:
        latest_swap = np.where(swap_positions == position, swap_values, -1).max(
            axis=0, initial=-1
        )
        return np.where(latest_swap < 0, position, latest_swap % num_slots)

    for step in range(num_slots):
        rng_states = mix64(rng_states)
        swap_targets = (
            step + ((rng_states & 0xFFFFFFFF) * (num_slots - step) >> 32)
        ).astype(np.int32)
        candidates = step << 32 | rng_states >> 32
        np.minimum.at(
            signatures.ravel(), set_ids * num_slots + get_slot(swap_targets), candidates
        )
        is_active[active_sets] = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        active_sets = np.flatnonzero(is_active)
        active_elements = np.flatnonzero(is_active[set_ids])
        if not len(active_sets):
            break
        swap_values = np.vstack([swap_values, step * num_slots + get_slot(step)]).take(
            active_elements, axis=1
        )
        swap_positions = np.vstack([swap_positions, swap_targets]).take(
            active_elements, axis=1
        )
        rng_states = rng_states[active_elements]
        set_ids = set_ids[active_elements]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each to a 64-bit key."""
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(signatures), 1))
    for values in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)
