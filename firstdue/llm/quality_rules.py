"""Quality rules with adaptive thresholds per language and source. No Python runs on the executors.

Mergeable quantile sketches estimate the quartiles of each ratio in `signals.text_ratios`. A
document fails a rule if its ratio is several interquartile ranges (IQRs) outside the quartiles for
its language and source. Unlike a percentile cutoff, these Tukey fences reject nothing from a clean
source.

Input requires `text`, `lang` and `source` columns. A null language or source forms a regular group.
Null or blank text has no words and fails the base rule. Rows are evaluated individually, so
duplicates and null ids are preserved. A value exactly at a threshold passes. Other columns are
never read, regardless of name, and empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.llm.frames import broadcast_or_salted_join
from firstdue.llm.signals import text_counts, text_ratios
from firstdue.llm.sketches import estimate_quantiles, build_sketches
from firstdue.sources.scratch import materialize


@dataclass(frozen=True)
class OutlierRule:
    """A rule that rejects low or high outliers of a text ratio.

    Attributes:
        least_spread: Lower bound on the IQR. Most prose contains no symbols, so an IQR of 0 would
            reject any document containing one.
    """

    ratio: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


@dataclass(frozen=True)
class QualityRules:
    """Quality rules and their threshold settings.

    Attributes:
        min_words, max_repeat_percent: Thresholds for the base rule, shared by all groups.
        spreads: Distance from a quartile to its outlier threshold, in IQRs.
        min_group_size: A source with fewer documents falls back to its language's quartiles, and
            a language with fewer falls back to the corpus quartiles.
    """

    rules: tuple[OutlierRule, ...] = (
        OutlierRule("word_length", 0.5, rejects_low=True),
        OutlierRule("symbols", 0.03),
        OutlierRule("capitals", 0.05),
        OutlierRule("non_letters", 0.05),
        OutlierRule("duplicate_lines", 0.12),
        OutlierRule("variety", 0.04, rejects_low=True, rejects_high=False),
    )
    min_words: int = 10
    max_repeat_percent: int = 20
    spreads: float = 3.0
    min_group_size: int = 30

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive, regardless of source."""
        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        return (word_count < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, config: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id` and text counts, with `base_failed`, `failed_rules` and `kept`."""
    counts = materialize(docs.select("doc_id", _group_key(), text_counts("text")))
    return _apply_rules(counts, _compute_quartiles(counts, config), config)


def filter_by_quality(
    docs: DataFrame, config: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass all rules. Counts are computed twice, so no row key is needed."""
    quartiles = _compute_quartiles(
        docs.select(_group_key(), text_counts("text")), config
    )
    counts = docs.select(F.struct("*").alias("row"), _group_key(), text_counts("text"))
    return _apply_rules(counts, quartiles, config).filter("kept").select("row.*")


def _group_key() -> Column:
    """Build a null-safe composite join key from language and source."""
    key_cols = (F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    return F.struct(*key_cols).alias("group")


def _compute_quartiles(counts: DataFrame, config: QualityRules) -> DataFrame:
    """Compute the `quartiles` to use for each `group` from documents that pass the base rule."""
    ratios = text_ratios()
    metrics = {"n_words": F.col("n_words")} | {
        r.ratio: ratios[r.ratio] for r in config.rules
    }
    sketches = build_sketches(counts.filter(~config.base_failed()), ["group"], metrics)
    wildcard = F.lit(None).cast("string")
    language_key = F.col("group").withField("source", wildcard)
    rollup_keys = [
        F.col("group"),
        language_key,
        language_key.withField("lang", wildcard),
    ]
    exploded_sketches = sketches.select(
        "*", F.posexplode(F.array(*rollup_keys)).alias("level", "scope")
    )
    rollup = materialize(
        estimate_quantiles(exploded_sketches, ["level", "scope"], [0.25, 0.5, 0.75])
    )
    reliable_quantiles = F.when(
        F.col("size") >= config.min_group_size, F.col("quantiles")
    )
    sources, languages = (
        rollup.filter(f"level = {n}").select("scope", reliable_quantiles)
        for n in (0, 1)
    )
    sources = sources.toDF("group", "of_source").withColumn("language", language_key)
    languages = languages.toDF("language", "of_language")
    corpus_quartiles = rollup.filter("level = 2").select("quantiles").scalar()
    return materialize(
        broadcast_or_salted_join(sources, languages, ["language"]).select(
            "group",
            F.coalesce("of_source", "of_language", corpus_quartiles).alias("quartiles"),
        )
    )


def _apply_rules(
    counts: DataFrame, quartiles: DataFrame, config: QualityRules
) -> DataFrame:
    ratios = text_ratios()
    # Ratios are noisy for short texts, so widen the thresholds in line with the standard error.
    variance_factor = F.col("quartiles.n_words")[1] / F.greatest("n_words", F.lit(1))
    iqr_multiplier = config.spreads * F.sqrt(F.greatest(variance_factor, F.lit(1.0)))

    def check_rule(rule: OutlierRule) -> Column:
        value = ratios[rule.ratio]
        ratio_quartiles = F.col("quartiles")[rule.ratio]
        margin = iqr_multiplier * F.greatest(
            ratio_quartiles[2] - ratio_quartiles[0], F.lit(rule.least_spread)
        )
        too_low = (value < ratio_quartiles[0] - margin) & rule.rejects_low
        too_high = (value > ratio_quartiles[2] + margin) & rule.rejects_high
        return F.when(too_low | too_high, rule.ratio)

    return (
        broadcast_or_salted_join(counts, quartiles, ["group"], "left")
        .withColumn("base_failed", config.base_failed())
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(check_rule, config.rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "quartiles")
    )
