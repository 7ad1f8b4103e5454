"""Detect contextual anomalies: trip values that are normal individually but unusual in combination.

Each feature is compared across trips in the same context: distance by route, duration by distance
and hour, and so on. Baselines use the median and interquartile range, which are robust to outliers.
A context with too few trips falls back to the next broader one, up to the whole table, so that rare
trips are scored too.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend
from farelake.layouts import PICKUP, ROUTE
from farelake.operators.joins import broadcast_if_small
from farelake.operators.trips import duration_seconds

MIN_CONTEXT_TRIPS = 12
ANOMALY_THRESHOLD = 6.0

# Values are log-scaled, so these are relative: 2% bins and a minimum spread of 15%.
_BIN_WIDTH = 0.02
_MIN_SPREAD = 0.15
_IQR_PER_STDDEV = 1.349


class AnomalyFeature(NamedTuple):
    """A feature value and the keys that group comparable trips, from narrowest to broadest."""

    value: Column
    contexts: list[Column]


def _signed_log_scale(value: Column) -> Column:
    """Apply a log-like scale that supports zero and negative values. Non-finite values become null."""
    return F.when(F.abs(value) < float("inf"), F.asinh(value))


def _anomaly_features() -> dict[str, AnomalyFeature]:
    miles = _signed_log_scale(F.col("trip_distance"))
    minutes = _signed_log_scale(duration_seconds() / 60)
    fare = _signed_log_scale(F.col("fare_amount"))
    total = _signed_log_scale(F.col("total_amount"))
    distance_bin, duration_bin, fare_bin = (
        F.floor(value * 4) for value in (miles, minutes, fare)
    )
    time_of_week = [F.floor(F.hour(PICKUP) / 3), is_weekend(F.col(PICKUP))]
    rate_code = F.col("ratecodeid")
    payment_type = F.col("payment_type")

    def build_feature(value: Column, *contexts: Sequence[Column]) -> AnomalyFeature:
        # xxhash64 skips nulls, so include null flags to distinguish (null, 1) from (1, null).
        keys = (
            F.xxhash64(
                F.lit(level), *(part for col in context for part in (col.isNull(), col))
            )
            for level, context in enumerate([*contexts, []])
        )
        return AnomalyFeature(value, list(keys))

    # Log differences represent ratios, which remain meaningful in the broadest context.
    pace = minutes - F.zeroifnull(miles)
    fare_per_mile = fare - F.zeroifnull(miles)
    return {
        "distance_for_route": build_feature(
            miles, [*map(F.col, ROUTE)], [F.col(ROUTE[0])]
        ),
        "duration_for_distance": build_feature(
            pace, [distance_bin, *time_of_week], [distance_bin]
        ),
        "fare_for_ride": build_feature(
            fare_per_mile,
            [rate_code, distance_bin, F.floor(duration_bin / 2)],
            [rate_code, distance_bin],
            [rate_code],
        ),
        "total_for_fare": build_feature(
            total - fare, [fare_bin, payment_type], [fare_bin]
        ),
    }


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute ``centre`` and ``spread`` per feature (``aspect``) and ``context`` with enough trips.

    Values are binned first, so each context shuffles only a small histogram regardless of its
    trip count.
    """
    observations = (
        F.struct(
            F.lit(name).alias("aspect"),
            context.alias("context"),
            F.lit(context is contexts[-1]).alias("is_widest"),
            F.rint(value / _BIN_WIDTH).alias("step"),
        )
        for name, (value, contexts) in _anomaly_features().items()
        for context in contexts
    )
    quartiles = F.percentile(
        F.col("step") * _BIN_WIDTH, [0.25, 0.5, 0.75], F.col("count")
    )
    spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    return (
        trips.select(F.inline(F.array(*observations)))
        .filter(F.col("step").isNotNull())
        .groupBy("aspect", "context", "is_widest", "step")
        .count()
        .groupBy("aspect", "context", "is_widest")
        .agg(
            F.sum("count").alias("trips"),
            quartiles[1].alias("centre"),
            F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
        )
        .filter(F.col("is_widest") | (F.col("trips") >= MIN_CONTEXT_TRIPS))
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add a robust z-score for each feature and a combined anomaly score.

    ``anomaly_score`` is the L2 norm of the z-scores, and ``oddest_aspect`` names the feature with the
    largest absolute z-score. Missing features are null and do not contribute. No trips are dropped.
    """
    features = _anomaly_features()
    scored = trips
    for name, (value, contexts) in features.items():
        baseline = baselines.filter(F.col("aspect") == name).select(
            "context", "centre", "spread"
        )
        baseline = broadcast_if_small(baseline)
        z_score = (value - F.col("centre")) / F.col("spread")
        scored = scored.withColumn(name, F.lit(None).cast("double"))
        for context in contexts:
            scored = (
                scored.withColumn("context", context)
                .join(baseline, "context", "left")
                .withColumn(name, F.coalesce(name, z_score))
                .drop(*baseline.columns)
            )
    deviations = [
        F.struct(F.abs(name).alias("size"), F.lit(name).alias("aspect"))
        for name in features
    ]
    max_deviation = F.greatest(*deviations)
    score = F.sqrt(sum(F.zeroifnull(F.col(name) * F.col(name)) for name in features))
    return scored.withColumns(
        {
            "anomaly_score": score,
            "oddest_aspect": F.when(
                max_deviation["size"].isNotNull(), max_deviation["aspect"]
            ),
            "is_anomaly": score > ANOMALY_THRESHOLD,
        }
    )
