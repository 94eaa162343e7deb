"""Byte-level BPE by dynamic programming over prefixes, without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that BPE encodes the pair's bytes as those two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each prefix therefore has one possible last token: the token
ending there that is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the tokens that end at each byte, and back-pointers recover the encoding. Runtime is
linear even for an arbitrarily long word.

The functions are column expressions, so IDs, duplicate rows, other columns and empty DataFrames
pass through unchanged. Null text is encoded as an empty string, and a null token ID array decodes
to an empty string. Texts are never truncated or padded.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from firstdue.llm.arrays import to_list_array
from firstdue.llm.runtime import prepare_workers
from firstdue.llm.words import map_texts

PIECE_CACHE_SIZE = 500_000
PAIR_CACHE_SIZE = 300_000

_NUM_BYTE_TOKENS = 256
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
# Byte-level pre-tokenizer regex, with placeholders for letters (L), numbers (N) and whitespace (S).
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to their own code point in a vocabulary file. The rest are remapped from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

CharacterClasses = dict[str, list[tuple[int, int]]]


class BytePairEncoding:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    The file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(tokenizer_json))
        prepare_workers(spark)
        self._shared = spark.sparkContext.broadcast(
            (tokenizer_json, character_classes())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs. Special token strings map to their own IDs."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _deserialise_ids(
                [self._codec.encode(text) for text in texts.to_pylist()]
            )

        return map_texts(text, encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null or unknown IDs and replacing invalid UTF-8."""

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._codec.decode(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` (little-endian 32-bit) and their `decoded` text."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = [self._codec.encode(text) for text in texts.to_pylist()]
            fields = [
                pa.array(ids, pa.binary()),
                self._codec.decode(_deserialise_ids(ids)),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return map_texts(text, round_trip_batch, "struct<ids: binary, decoded: string>")

    @cached_property
    def _codec(self) -> Codec:
        """Build the codec per task, so workers release its memory before other stages run."""
        return Codec(*self._shared.value)


class _BoundedCache(dict):
    """Memoizes up to `capacity` results. Frequent keys appear early, so nothing is evicted."""

    def __init__(self, compute_fn: Callable, capacity: int) -> None:
        self._compute = compute_fn
        self._capacity = capacity

    def __missing__(self, key: object) -> object:
        value = self._compute(key)
        if len(self) < self._capacity and sys.getsizeof(key) < 200:
            self[key] = value
        return value


class Codec:
    """Task-local BPE encoder and decoder. Byte tokens rank first, followed by merged tokens."""

    def __init__(self, tokenizer_json: str, char_classes: CharacterClasses) -> None:
        tokenizer = json.loads(tokenizer_json)
        vocabulary = tokenizer["model"]["vocab"]
        merges = tokenizer["model"]["merges"]
        unprintable = [
            byte for byte in range(_NUM_BYTE_TOKENS) if byte not in _PRINTABLE_BYTES
        ]
        byte_chars = [
            chr(_NUM_BYTE_TOKENS + unprintable.index(b) if b in unprintable else b)
            for b in range(_NUM_BYTE_TOKENS)
        ]
        ranks = {char: rank for rank, char in enumerate(byte_chars)}
        token_bytes = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)]
        self._size = _NUM_BYTE_TOKENS + len(merges)
        self._halves: list[tuple[int, int]] = [
            (byte, byte) for byte in range(_NUM_BYTE_TOKENS)
        ]
        self._merged: dict[int, int] = {}
        for rank, merge in enumerate(merges, start=_NUM_BYTE_TOKENS):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first not in ranks or second not in ranks or first + second in ranks:
                raise ValueError(
                    "every merge must make a new token of two earlier ones"
                )
            left, right = ranks[first], ranks[second]
            ranks[first + second] = self._merged[left * self._size + right] = rank
            self._halves.append((left, right))
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._ids = [vocabulary[token] for token in ranks]
        self._suffixes = self._suffix_automaton(token_bytes)

        special_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        bytes_by_id = dict(zip(self._ids, token_bytes)) | {
            i: text.encode() for text, i in special_tokens.items()
        }
        self._contents = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)]
        )
        self._special = {
            text: _serialise_ids([token_id])
            for text, token_id in special_tokens.items()
        }
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        # BMP-only character classes compile to bitmaps, which are several times faster.
        self._plain_piece = _compile_pretokenizer(char_classes, _MAX_BMP_CODE_POINT)
        self._any_piece = _compile_pretokenizer(char_classes, sys.maxunicode)
        self._pieces = _BoundedCache(self._encode_piece, PIECE_CACHE_SIZE)
        self._pairs = _BoundedCache(
            lambda pair: self.compatible(*divmod(pair, self._size)), PAIR_CACHE_SIZE
        )

    def encode(self, text: str) -> bytes:
        """Encode text as token IDs serialized as little-endian 32-bit integers."""
        encoded: list[bytes] = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                encoded.append(self._special[part])
            else:
                pattern = (
                    self._any_piece
                    if _NON_BMP_PATTERN.search(part)
                    else self._plain_piece
                )
                encoded.extend(map(self._pieces.__getitem__, pattern.findall(part)))
        return b"".join(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to a string."""
        unknown_id = len(self._contents) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._contents.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        text_bytes = pc.binary_join(
            to_list_array(token_bytes, lengths), b""
        ).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in text_bytes], pa.string()
        )

    def compatible(self, left: int, right: int, before: int | None = None) -> bool:
        """Return whether no merge crosses the boundary between two tokens.

        If `before` is given, only merges of a lower rank are considered. The tokens' merges are
        undone in reverse order. At each step, the two subtokens at the boundary must not have a
        merge that precedes the one just undone. BPE breaks ties by applying the leftmost merge.
        """
        rank_limit = vocab_size = self._size
        if before is not None:
            rank_limit = before
        while self._merged.get(left * vocab_size + right, vocab_size) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _suffix_automaton(self, token_bytes: list[bytes]) -> ahocorasick.Automaton:
        """Build an automaton that maps every token BPE can produce to its rank and length."""
        automaton = ahocorasick.Automaton()
        is_reachable = [True] * _NUM_BYTE_TOKENS
        for rank, (left, right) in enumerate(
            self._halves[_NUM_BYTE_TOKENS:], start=_NUM_BYTE_TOKENS
        ):
            both_reachable = is_reachable[left] and is_reachable[right]
            is_reachable.append(
                both_reachable and self.compatible(left, right, before=rank)
            )
        for rank, content in enumerate(token_bytes):
            if is_reachable[rank]:
                automaton.add_word(content.decode("latin-1"), (rank, len(content)))
        automaton.make_automaton()
        return automaton

    def _encode_piece(self, piece: str) -> bytes:
        pair_cache, vocab_size = self._pairs, self._size
        last_tokens = [0]
        back_pointers = [0]
        last_end = -1
        for end, (token, length) in self._suffixes.iter(
            piece.encode().decode("latin-1")
        ):
            if end > last_end:
                start = end + 1 - length
                if not start or pair_cache[last_tokens[start] * vocab_size + token]:
                    last_tokens.append(token)
                    back_pointers.append(start)
                    last_end = end
        ids, prefix_length = [], last_end + 1
        while prefix_length:
            ids.append(self._ids[last_tokens[prefix_length]])
            prefix_length = back_pointers[prefix_length]
        return _serialise_ids(ids[::-1])


@cache
def character_classes() -> CharacterClasses:
    """Return the code point ranges that `tokenizers` treats as letters, numbers and whitespace.

    The library is queried directly because its Unicode version may differ from Python's.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def find_ranges(pattern: str) -> list[tuple[int, int]]:
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        chunks = (
            all_chars[start : start + 0x10000]
            for start in range(0, len(all_chars), 0x10000)
        )
        runs = (run for chunk in chunks for run, _ in matcher.pre_tokenize_str(chunk))
        return [(ord(run[0]), ord(run[-1])) for run in runs]

    return {
        "L": find_ranges(r"\p{L}+"),
        "N": find_ranges(r"\p{N}+"),
        "S": find_ranges(r"\s+"),
    }


def _compile_pretokenizer(
    char_classes: CharacterClasses, max_code_point: int
) -> re.Pattern[str]:
    def format_ranges(ranges: list[tuple[int, int]]) -> str:
        return "".join(
            f"\\U{low:08x}-\\U{min(high, max_code_point):08x}"
            for low, high in ranges
            if low <= max_code_point
        )

    return re.compile(
        _PRETOKENIZER_TEMPLATE.format(
            **{name: format_ranges(ranges) for name, ranges in char_classes.items()}
        )
    )


def _serialise_ids(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def _deserialise_ids(serialised: list[bytes]) -> pa.Array:
    lengths = np.array([len(ids) // 4 for ids in serialised])
    return to_list_array(np.frombuffer(b"".join(serialised), "<i4"), lengths)


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = tokenizer["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
