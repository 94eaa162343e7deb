"""Words, which are runs of anything but ASCII white space, as columns and inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from firstdue.llm.arrays import chunk_ranges, positions_in_runs, run_sums, mix64
from firstdue.llm.runtime import prepare_workers

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

# What a row counts for besides its text, so that a portion of tiny texts stays small too.
_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: Column | str) -> Column:
    """A text with null read as empty, and bytes that are not UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def extract_words(text: Column) -> Column:
    """The array of a text's words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_chunk_ranges(
    texts: pa.Array, budget: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `budget` bytes, which bound a task's working memory."""
    return chunk_ranges(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, budget
    )


def map_texts(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """The column that `compute` makes of texts, which it gets in portions and without nulls."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf(schema)
    def in_portions(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[start:end]) for start, end in text_chunk_ranges(texts)]
        )

    return in_portions(sanitize_text(text))


class TokenizedTexts(NamedTuple):
    """The words of several texts: `lengths` of them per text, as `indices` into `vocabulary`."""

    vocabulary: pa.Array
    indices: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts without nulls into words."""
    texts = pc.ascii_trim_whitespace(texts)
    blank = pc.equal(pc.binary_length(texts), 0)
    lists = pc.ascii_split_whitespace(pc.if_else(blank, None, texts))
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, computed eight bytes at a time."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, content = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    padded = content.to_pybytes() + bytes(8)
    eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    chunks = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], chunks) + 8 * positions_in_runs(chunks)
    remaining = np.repeat(offsets[1:], chunks) - starts
    values = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return run_sums(mix64(mix64(values) + remaining.view(np.uint64)), chunks, np.uint64)
