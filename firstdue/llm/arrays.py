"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = values + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Each element's position within its run: 0, 1, 0, 1, 2 for lengths 2 and 3."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each of consecutive runs, which is 0 for an empty one."""
    sums = np.zeros(len(lengths), dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=dtype
    )
    return sums


def iter_run_bounds(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal neighbours."""
    changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(labels)] if len(labels) else [])


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut rows into even ranges whose sizes add up to about `budget`. No row is ever split."""
    offsets = lengths_to_offsets(sizes)
    count = max(1, round(offsets[-1] / budget))
    return iter_run_bounds(offsets[:-1] * count // (offsets[-1] + 1))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Large rows as dictionaries, converted one at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, which suits small and sorted ones.

    The first byte tells how many planes there are: high ones that are all 0 are left out.
    """
    unsigned = np.ascontiguousarray(values).view(f"<u{values.itemsize}").ravel()
    used = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    planes = unsigned.view(np.uint8).reshape(-1, values.itemsize).T[:used]
    return bytes([used]) + zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def decompress_ints(packed: bytes, dtype: type) -> np.ndarray:
    """The flat array of integers that `pack` was given."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    content = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for index, plane in enumerate(planes):
        content[:, index] = plane
    return content.view(dtype).ravel()
