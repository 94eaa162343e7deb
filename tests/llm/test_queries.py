"""Tests for the corpus queries and pipeline on the sample corpus and on empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firstdue.llm import queries, statements
from firstdue.llm.runtime import resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    document_table,
    documents,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support.results import assert_tables_equal, collect_sorted_rows

REFERENCE_SQL_BY_QUERY = {
    queries.quality_verdicts: statements.TEXT_COUNTS_SQL,
    queries.language_model_scores: statements.WORD_SCORES_SQL,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
    queries.duplicate_groups: statements.DUPLICATE_GROUPS_SQL,
    queries.secret_spans: statements.PATTERN_COUNTS_SQL,
}
QUERIES_WITHOUT_REFERENCE_SQL = [
    queries.source_mix,
    queries.quality_scores,
    queries.stored_tokens,
    queries.bpe_round_trip,
]


@pytest.fixture(scope="module")
def empty_corpus(sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample, query):
    expected = run_reference_sql(REFERENCE_SQL_BY_QUERY[query], sample)
    assert_tables_equal(query(spark, sample).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_REFERENCE_SQL, corpus_pipeline.run],
)
def test_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_quality_predictions_match_held_out_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    held_out = (
        queries.quality_scores(spark, sample).filter("held_out").join(labels, "doc_id")
    )
    is_correct = [row.predicted == row.quality for row in held_out.collect()]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1, 1, 2]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("secrets", [None, 1, 1, 2, 3, 4]),
        ("mixing", [None, 1, 2]),
        ("bpe", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, ids):
    rng = random.Random(1)
    texts = {
        None: generate_text(rng, 99),
        1: generate_text(rng, 99),
        2: generate_text(rng, 20_000),
        3: None,
        4: "",
    }
    docs = documents(
        spark, [(doc_id, texts[doc_id], None, None) for doc_id in [*texts, 1]]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert collect_sorted_rows(result.select("doc_id")) == [(doc_id,) for doc_id in ids]
    assert result.dtypes == docs.dtypes or name == "bpe"


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 200), "en", "a" if n < 20 else None) for n in range(90)
    ]
    # The password is a dummy value, and the last three texts are deliberately low quality.
    rows[0] = (0, f"{rows[0][1]} password=made-up-for-a-test", None, "a")
    rows += [rows[1], (90, rows[2][1] + " more", "en", "a")]
    rows += [
        (91, generate_text(rng, 200).upper(), "en", "a"),
        (92, None, "en", "a"),
        (93, "", "en", "a"),
    ]
    table = document_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, table["lang"])
    pq.write_table(table, tmp_path / "documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    decoded_rows = [
        (row.doc_id, row.source, tokenizer.decode(row.ids)) for row in result
    ]
    assert {doc_id for doc_id, source, _ in decoded_rows if source == "a"} == set(
        range(20)
    )
    assert Counter(text[-9:] for doc_id, _, text in decoded_rows if doc_id == 0) == {
        " [SECRET]": 3
    }
    words_per_source = Counter(
        source for _, source, text in decoded_rows for _ in split_words(text)
    )
    assert words_per_source == {"a": 3 * 4001, None: 18_001 - 3 * 4001}
