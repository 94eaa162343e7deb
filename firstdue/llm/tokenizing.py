"""Text tokenization on executors using the `tokenizers` library."""

from __future__ import annotations

from hashlib import sha256
from itertools import islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firstdue.llm.arrays import to_list_array, lengths_to_offsets
from firstdue.llm.words import split_words

WORD_CACHE_SIZE = 650_000
MAX_CACHED_WORD_LENGTH = 64
ENCODE_BATCH_SIZE = 500

_PROBE_TEXT = " One  two,\tthree's\n\n4 5.\r\n"


class TextEncoder:
    """Encodes texts as serialized token ids, without truncation, padding or added special tokens.

    Args:
        path: The tokenizer's JSON file, read on the driver and broadcast to the executors.
        end_id: The token id appended to every text.
        by_word: Encode each distinct word once and cache its ids, which is many times faster.
            Requires a tokenizer that drops whitespace and encodes each word independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        word_encoding = tokenizer.encode(
            _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
        )
        if by_word and text_encoding.ids != word_encoding.ids:
            raise ValueError(
                f"{path} encodes white space, so it can't be applied word by word"
            )
        self.digest = sha256(definition.encode()).hexdigest()
        self.id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end id, serialized as `id_type` integers."""
        key = (self.digest, self.id_type)
        if key not in _worker_state:
            _worker_state.clear()
            _worker_state[key] = (_load_tokenizer(self._definition.value), {})
        tokenizer, word_cache = _worker_state[key]
        if not self._by_word:
            encodings = (
                tokenizer.encode(t, add_special_tokens=False) for t in texts.to_pylist()
            )
            return [
                np.array(enc.ids, self.id_type).tobytes() + self._end
                for enc in encodings
            ]

        words = split_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(word_cache.get, vocabulary), object, len(vocabulary))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), ENCODE_BATCH_SIZE):
            batch_indices = cache_misses[start : start + ENCODE_BATCH_SIZE]
            batch_words = vocabulary[batch_indices].tolist()
            encoded = self._encode_words(tokenizer, batch_words)
            ids[batch_indices] = np.array(encoded, object)
            # Frequent words appear early, so nothing is evicted once the cache is full.
            cacheable = (
                pair
                for pair in zip(batch_words, encoded)
                if len(pair[0]) <= MAX_CACHED_WORD_LENGTH
            )
            word_cache.update(islice(cacheable, WORD_CACHE_SIZE - len(word_cache)))
        ids_per_text = to_list_array(
            pa.array(ids, pa.binary()).take(words.indices), words.lengths
        )
        return [
            joined + self._end
            for joined in pc.binary_join(ids_per_text, b"").to_pylist()
        ]

    def _encode_words(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """Encode the words as one string, which is twice as fast, then split the ids by offset."""
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, self.id_type)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        token_counts = np.bincount(
            word_ends.searchsorted(token_starts, "right"), minlength=len(words)
        )
        content = ids.tobytes()
        offsets = lengths_to_offsets(token_counts * ids.itemsize).tolist()
        return [content[start:end] for start, end in pairwise(offsets)]


_worker_state: dict[tuple[str, str], tuple[Tokenizer, dict[str, bytes]]] = {}


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
