"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from zlib import crc32

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\n\nWORDS ",
    "no break wide\x1cunit\x85next line\x00null",
    "Éa éA İ ß ΣΑΣ é ́ 日本語 🙂🙂 \U00010400",
    "it's  they'll\r\n 12345 ,,, <|endoftext|>x<|startoftext|> <|endoftext|",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row group size count kept version document spans words block train key ids n_words n_tokens
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ble di en for ha in lo ment nu or pre ri sa tion u ver wa".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words arranged into sentences and lines."""
    parts = []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        separator = ".\n" if index % 48 == 47 else ". " if index % 12 == 11 else " "
        parts.append((word if index % 12 else word.capitalize()) + separator)
    return "".join(parts).rstrip()


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a partitioned documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(document_table(rows)).coalesce(partitions)
    return docs.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), [str], int
        )
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
