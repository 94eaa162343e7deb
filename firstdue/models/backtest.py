"""Backtest model scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.functions.measures import ratio
from firstdue.operators.ranking import rank_descending
from firstdue.sources.scratch import materialize


def score_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute predicted and actual `label` rates per `score` quantile band, with band 1 riskiest.

    Tied scores share a band, so a band may be oversized or missing. `lift` is a band's actual rate
    divided by the overall rate.
    """
    scored = materialize(scored.select("label", "score"))
    loan_count, overall_rate = scored.agg(F.count("*"), F.avg("label")).first()
    band = F.floor((F.col("rank") - 1) * bands / loan_count).cast("int") + 1
    return (
        rank_descending(scored, ["score"], "rank")
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("loans"),
            F.sum("label").alias("defaults"),
            F.min("score").alias("min_score"),
            F.avg("score").alias("predicted_rate"),
            F.avg("label").alias("actual_rate"),
        )
        .withColumn("lift", ratio("actual_rate", F.lit(overall_rate)))
    )
