"""K-means clustering of loans by days past due (DPD) in the first payment periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null, clamp
from firstdue.functions.dates import days_since
from firstdue.functions.flags import indicator
from firstdue.operators.skew import HotKeys, skew_aware_join
from firstdue.sources.scratch import materialize

PERIOD_COLUMNS = ["dpd_1", "dpd_2", "dpd_3", "dpd_4"]
PERIOD_DAYS = 30
NUM_SEGMENTS = len(PERIOD_COLUMNS) + 1

Centroids = tuple[tuple[float, ...], ...]


def repayment_profiles(fpd: DataFrame, history: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the maximum DPD per period after first due, for holdings observed in every period."""
    period = F.floor(days_since("obs_date", "first_due") / PERIOD_DAYS)
    clamped_dpd = clamp(F.col("obs_dpd"), 0, PERIOD_DAYS * len(PERIOD_COLUMNS))
    max_dpds = [
        F.max(F.when(period == i, clamped_dpd)).alias(name)
        for i, name in enumerate(PERIOD_COLUMNS)
    ]
    observations = skew_aware_join(
        history, fpd.select(*HOLDING_KEYS, "first_due"), HOLDING_KEYS, hot=hot
    )
    return (
        observations.groupBy(*HOLDING_KEYS)
        .agg(*max_dpds)
        .filter(all_not_null(*PERIOD_COLUMNS))
    )


def repayment_segments(profiles: DataFrame) -> DataFrame:
    """Add each profile's k-means `segment`, numbered from lowest to highest DPD.

    Centroids are initialized by grouping on the number of late periods, and each iteration can
    only improve on that baseline. Spark ML's k-means does not accept initial centroids. Iterations
    run on the distinct profiles weighted by count, and collect one row per segment.
    """
    profiles = materialize(profiles)
    points = materialize(
        profiles.groupBy(PERIOD_COLUMNS).agg(F.count("*").alias("weight"))
    )
    num_late_periods = sum(indicator(F.col(name) > 0) for name in PERIOD_COLUMNS)
    initial_assignment = F.struct(
        F.lit(0.0).alias("distance"), num_late_periods.alias("segment")
    )
    centroids = _update_centroids(points, initial_assignment)
    nearest = _nearest_centroid()
    seen_centroids = set()
    while centroids not in seen_centroids:
        seen_centroids.add(centroids)
        centroids = _update_centroids(_with_centroids(points, centroids), nearest)
    segment = nearest["segment"].alias("segment")
    return _with_centroids(profiles, centroids).select(*profiles.columns, segment)


def _update_centroids(points: DataFrame, assignment: Column) -> Centroids:
    """Compute each cluster's weighted mean, reseeding empty clusters from the farthest outliers."""
    weight = F.col("weight")
    means = [F.sum(F.col(name) * weight) / F.sum(weight) for name in PERIOD_COLUMNS]
    clusters = (
        points.withColumn("assigned", assignment)
        .groupBy("assigned.segment")
        .agg(
            F.array(means).alias("mean"),
            F.max(F.struct("assigned.distance", *PERIOD_COLUMNS)).alias("outlier"),
        )
        .collect()
    )
    outliers = sorted(
        (row.outlier for row in clusters if row.outlier.distance > 0), reverse=True
    )
    centroids = [
        *(row.mean for row in clusters),
        *(outlier[1:] for outlier in outliers),
    ][:NUM_SEGMENTS]
    return tuple(
        sorted(map(tuple, centroids), key=lambda centroid: (sum(centroid), centroid))
    )


def _with_centroids(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the centroids as a literal `centres` column, padding missing ones with infinity."""
    padding = [(float("inf"),) * len(PERIOD_COLUMNS)] * (NUM_SEGMENTS - len(centroids))
    return df.withColumn(
        "centres", F.lit([list(map(float, c)) for c in (*centroids, *padding)])
    )


def _nearest_centroid() -> Column:
    """Return the squared `distance` and `segment` number of the nearest centroid in `centres`."""

    def build_candidate(index: int) -> Column:
        diffs = [
            F.col(name) - F.col("centres")[index][axis]
            for axis, name in enumerate(PERIOD_COLUMNS)
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        return F.struct(
            squared_distance.alias("distance"), F.lit(index + 1).alias("segment")
        )

    return F.least(*map(build_candidate, range(NUM_SEGMENTS)))
