"""Five-stage pipeline from raw documents to training tokens, materialized after each stage.

Each stage reads the output of the previous one. All but the last preserve their input columns,
including extra columns with arbitrary names. Every stage processes full texts of any length and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.llm.bpe import BytePairEncoding
from firstdue.llm.mixing import mix_sources
from firstdue.llm.near_duplicates import drop_near_duplicates
from firstdue.llm.quality_rules import filter_by_quality
from firstdue.llm.queries import BYTE_TOKENIZER, read_table, rotating_weights
from firstdue.llm.randomness import RandomnessModel, bootstrap_samples
from firstdue.llm.runtime import resolve_tokenizer_path, working_space
from firstdue.llm.secret_scan import SecretScanner


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and blank texts are dropped. A null language or source forms its own group. Null ids and
    duplicate rows get no special handling, and a document exactly on a threshold is kept.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with the same id are collapsed into one. Rows with a null id or a null or blank text are
    kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving the rest of the document intact.

    All rows are kept, including duplicates. Rows with no secrets or a null text are unchanged.
    """
    return SecretScanner(RandomnessModel.fit(bootstrap_samples(docs))).redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of words.

    A null source is ordered last, and a null id is treated as a regular id. Duplicate rows count
    once. Null and blank texts have no words and are dropped.
    """
    return mix_sources(docs, rotating_weights).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mixed corpus as token `ids`.

    Returns one row per input row, including duplicates and rows with nulls. A null or empty text
    yields no token ids.
    """
    token_ids = BytePairEncoding(spark, resolve_tokenizer_path(BYTE_TOKENIZER)).encode(
        "text"
    )
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, deleting each stage's files once the next stage completes."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        with working_space(spark) as workspace:
            docs = workspace.store(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.release()
        previous_workspace = workspace
    return docs
