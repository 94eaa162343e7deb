"""File-writing operators produce complete results when their tasks fail and are retried."""

from __future__ import annotations

import random
from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from firstdue.llm import token_store, warc_writer
from firstdue.llm.queries import WORD_TOKENIZER
from firstdue.llm.runtime import resolve_tokenizer_path
from firstdue.llm.token_store import TokenStore
from firstdue.llm.tokenizing import TextEncoder
from firstdue.llm.warc_reader import read_records
from tests.llm.corpus import documents, generate_text
from tests.support.results import collect_sorted_rows


@pytest.fixture(params=["while writing", "after writing"])
def dying_once(request, tmp_path):
    """Yield a wrapper that fails a task's first attempt, then assert that a failure occurred."""
    fail_mid_write = request.param == "while writing"
    failure_marker = tmp_path / "died"

    def yield_then_fail(batches):
        yield from batches
        failure_marker.touch()
        raise OSError("failure made up for the test")

    def inject_failure(task):
        def wrapper(*args):
            *leading_args, batches = args
            if TaskContext.get().attemptNumber() > 0:
                return task(*args)
            if fail_mid_write:
                return task(*leading_args, yield_then_fail(islice(batches, 1)))
            return yield_then_fail(task(*args))

        return wrapper

    yield inject_failure
    assert failure_marker.exists()


def test_token_store_ignores_shards_from_failed_attempts(
    spark, tmp_path, monkeypatch, dying_once
):
    rng = random.Random(0)
    docs_df = documents(
        spark, [(doc_id, generate_text(rng, 20)) for doc_id in range(50)]
    )
    encoder = TextEncoder(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    baseline_store = TokenStore.write(docs_df, encoder, f"{tmp_path}/undisturbed")
    monkeypatch.setattr(
        token_store, "_write_shard", dying_once(token_store._write_shard)
    )
    store = TokenStore.write(docs_df, encoder, f"{tmp_path}/retried")
    assert collect_sorted_rows(store.read(packed=True)) == collect_sorted_rows(
        baseline_store.read(packed=True)
    )


def test_archive_retries_write_each_record_exactly_once(
    spark, tmp_path, monkeypatch, dying_once
):
    monkeypatch.setattr(warc_writer, "_write_file", dying_once(warc_writer._write_file))
    captures_df = spark.range(0, 30, numPartitions=3).select(
        F.col("id").alias("capture_id"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in ("url", "request", "response")
        ),
        F.timestamp_seconds("id").alias("fetched_at"),
        F.col("id").cast("string").cast("binary").alias("payload"),
        F.lit(None).cast("map<string, string>").alias("metadata"),
    )
    archives_df = warc_writer.write_archives(captures_df, f"{tmp_path}/archives")
    payloads = read_records(spark, f"{tmp_path}/archives").select("payload").collect()
    assert sorted(int(payload) for (payload,) in payloads) == list(range(30))
    assert collect_sorted_rows(archives_df.select("records")) == [(10,)] * 3
