"""Queries that apply the operators to full tables, given a SparkSession and an input directory."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.llm.bpe import BytePairEncoding
from firstdue.llm.language_model import score_texts
from firstdue.llm.mixing import Source, mix_sources
from firstdue.llm.near_duplicates import near_duplicate_groups
from firstdue.llm.quality_classifier import fit_classifier, text_statistics
from firstdue.llm.quality_rules import evaluate_quality
from firstdue.llm.randomness import RandomnessModel, bootstrap_samples
from firstdue.llm.runtime import resolve_tokenizer_path
from firstdue.llm.search import quantize, top_inner_products
from firstdue.llm.secret_scan import SECRET_KINDS, RANDOM_KIND, SecretScanner
from firstdue.llm.token_store import TokenStore
from firstdue.llm.tokenizing import TextEncoder
from firstdue.sources import files
from firstdue.sources.scratch import ScratchFolder, materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def rotating_weights(sources: list[Source]) -> list[float]:
    """Assign `SOURCE_WEIGHTS` to the sorted sources in round-robin order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in a mix the same size as the corpus."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).report()


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of fixed-pattern spans."""
    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(RandomnessModel.fit(bootstrap_samples(docs)))

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return docs.select("doc_id", scanner.spans("text").alias("spans")).select(
        "doc_id",
        *(count_spans(kind) for kind in SECRET_KINDS if kind != RANDOM_KIND),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(vectors, queries, NUM_NEIGHBOURS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    held_out = _is_held_out(folds=4)
    statistics = materialize(
        text_statistics(read_table(spark, data_dir, "documents"), "doc_id")
    )
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    labels = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    classifier = fit_classifier(statistics.join(labels, "doc_id"))
    return statistics.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.score("statistics").alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), train=~_is_held_out(folds=7)
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back and return offsets and checksums."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoder = TextEncoder(spark, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    docs = read_table(spark, data_dir, "documents")
    tokens_df = TokenStore.write(docs, encoder, ScratchFolder(spark).path).read(
        packed=True
    )
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoding = BytePairEncoding(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", encoding.round_trip("text").alias("trip")).select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, based on a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
