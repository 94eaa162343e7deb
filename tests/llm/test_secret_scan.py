"""Tests for secret patterns and the randomness model. All keys and passwords are fake."""

from __future__ import annotations

import base64
import random

import pytest

from firstdue.llm.randomness import RandomnessModel, bootstrap_samples
from firstdue.llm.secret_scan import SecretScanner
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FAKE_SECRET = "q7ZkP2xWv9RtB4mJ8sYcL1dN"
IDENTIFIERS = [
    "getUserAccountBalance",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_UPLOAD_CHUNK_BYTES",
    "internationalization",
    "state-of-the-art-results",
    "usr/local/share/doc/python3",
    "report_2024-03-17_final_v2",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 40,
]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(400))]),
    )
    return SecretScanner(
        RandomnessModel.fit(bootstrap_samples(docs_df, sample_documents=300))
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('🙂 PassWord\' :  "correct.horse"', [("assign", 2, 29)]),
        ("apikey=twelve.chars token=eleven.char", [("assign", 0, 19)]),
        ("token=token =a.long.enough.value", []),
        ("ſecret=a.long.enough.value", []),
        ("AKIA" + "EXAMPLE0" * 2 + " AKIA" + "A" * 13, [("access", 0, 20)]),
        ("#" + "abc0" * 4 + " " + "f" * 15, [("hex", 1, 17)]),
        ("secret=" + "09af" * 4, [("assign", 0, 23), ("hex", 7, 23)]),
    ],
)
def test_patterns(scanner, text, spans):
    assert [span for span in scanner.find(text) if span.kind != "random"] == spans


def test_model_adds_random_spans_only_for_likely_keys(scanner):
    assert scanner.find(f"é name={FAKE_SECRET}==.") == [("random", 7, 33)]
    assert scanner.find(f"token: {FAKE_SECRET}") == [
        ("assign", 0, 31),
        ("random", 7, 31),
    ]
    assert scanner.find("token: insert_your_value_here") == [("assign", 0, 29)]


def test_detects_held_out_keys_and_ignores_identifiers(scanner):
    rng = random.Random(1)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        rng.choice(encoders)(rng.randbytes(rng.randint(15, 40))).decode()
        for _ in range(400)
    ]
    assert sum(bool(scanner.find(key)) for key in keys) >= 0.98 * len(keys)
    names = [
        generate_text(rng, 5).replace(" ", rng.choice(["", "_", "-"]))
        for _ in range(400)
    ]
    assert [name for name in IDENTIFIERS + names if scanner.find(name)] == []


def test_redaction_changes_only_secrets(spark, scanner):
    long_text = generate_text(random.Random(2), 50_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, long_text)]
    docs_df = documents(
        spark,
        [*clean_rows, (20, f"{long_text} {FAKE_SECRET} and secret={'09af' * 4}!")],
        partitions=1,
    )
    expected_df = documents(
        spark, [*clean_rows, (20, f"{long_text} [SECRET] and [SECRET]!")]
    )
    assert scanner.redact(docs_df).collect() == expected_df.collect()
    spans_per_doc = [
        spans for (spans,) in docs_df.select(scanner.spans("text")).collect()
    ]
    assert [len(spans) for spans in spans_per_doc] == [0] * len(clean_rows) + [4]
