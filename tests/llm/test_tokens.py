"""Tests that compare the BPE encoder and the token store with the `tokenizers` library."""

from __future__ import annotations

import json
import random
import sys
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firstdue.llm.bpe import BytePairEncoding, Codec, character_classes
from firstdue.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from firstdue.llm.runtime import resolve_tokenizer_path
from firstdue.llm.token_store import TokenStore
from firstdue.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*"ab sS't\n\t\r0.-=é́ \x1c\x85Σ", "  ", "the", "🙂", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return Codec(definition, character_classes())


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_encode_matches_reference_tokenizer(codec, library, text):
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == encode_token_ids(
        library, text
    )


def test_encodes_all_unicode_planes_and_very_long_words(codec, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    ]
    long_word = "".join(random.Random(0).choices("aeinrst", k=50_000))
    for text in (
        "".join(f"{chr(cp)}'s" for cp in code_points),
        long_word,
        "=" * 20_001,
    ):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == encode_token_ids(
            library, text
        )


@pytest.mark.parametrize("seed", range(5))
def test_random_merge_lists_with_unreachable_tokens(definition, seed):
    rng = random.Random(seed)
    tokenizer_config = json.loads(definition)
    vocabulary = {
        token: n for token, n in tokenizer_config["model"]["vocab"].items() if n < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if (token := "".join(pair)) not in vocabulary and len(token) < 8:
            vocabulary[token] = len(vocabulary)
            tokens.append(token)
            merges.append(pair)
    tokenizer_config["model"] |= {"vocab": vocabulary, "merges": merges}
    config_json = json.dumps(tokenizer_config | {"added_tokens": []})
    codec = Codec(config_json, character_classes())
    reference = Tokenizer.from_str(config_json)
    for text in ("".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(300)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == encode_token_ids(
            reference, text
        )


@settings(max_examples=200, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_column_encode_decode_round_trip(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text(random.Random(0), 30_000)),
    ]
    encoding = BytePairEncoding(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = documents(spark, rows, partitions=1).withColumn(
        "ids", encoding.encode("text")
    )
    decoded_null = encoding.decode(F.lit(None).cast("array<int>"))
    actual = encoded_df.select(
        "doc_id", "ids", encoding.decode("ids"), decoded_null
    ).collect()
    assert actual == [
        (n, encode_token_ids(library, text), text or "", "") for n, text in rows
    ]


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding(spark, resolve_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(
            spark, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, by_word=True
        )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, word_library, texts):
    actual = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [[*encode_token_ids(word_library, text), 1] for text in texts]


def test_store_orders_documents_and_supports_filtered_reads(
    spark, tmp_path, encoder, word_library
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 30) for _ in range(600)),
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    TokenStore.write(
        documents(spark, rng.sample(rows, len(rows))), encoder, f"{tmp_path}/a b"
    )
    store = TokenStore(spark, f"{tmp_path}/a b")
    token_ids = [[*encode_token_ids(word_library, text), 1] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    assert sorted(store.read().collect(), key=lambda row: row.start) == expected
    assert sorted(store.read(F.col("doc_id").isin(20, 400)).collect()) == [
        expected[23],
        expected[403],
    ]
    size_without_dict = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for ids in token_ids[-600:]
    )
    assert (
        store.index().filter("doc_id > 8").agg(F.sum("length")).first()[0]
        < 0.85 * size_without_dict
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, rows), encoder, store.path)


def test_store_shards_wide_ids_and_rejects_mismatched_dictionary(
    spark, tmp_path, library
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoder = TextEncoder(
        session, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=70_000
    )
    store = TokenStore.write(
        documents(session, [(2, " b"), (1, "a")]), encoder, str(tmp_path)
    )
    assert len(store.manifest["shard_starts"]) == 2
    assert sorted(store.read().collect()) == [
        (1, 0, 2, [*encode_token_ids(library, "a"), 70_000]),
        (2, 2, 2, [*encode_token_ids(library, " b"), 70_000]),
    ]
    store.manifest["dictionary_sha256"] = "0" * 64
    with pytest.raises(ValueError, match="another dictionary"):
        store.read()
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path / "shards"))
