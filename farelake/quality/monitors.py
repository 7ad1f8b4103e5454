"""Drift and anomaly monitors that compare trips across days, across months and within routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, batch_month_index
from farelake.functions.clock import SECONDS_PER_HOUR, epoch_seconds, from_epoch_seconds
from farelake.layouts import PICKUP, ROUTE, TRIP_KEY
from farelake.operators.frames import all_not_null, unpivot_columns
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import (
    exact_quantiles,
    linear_buckets,
    log_buckets,
    running_totals,
    value_counts,
)
from farelake.operators.trips import duration_seconds, picked_up_in_batch
from farelake.runtime.workspace import materialize

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
ALERT_DEVIATIONS = 3
# Keeps floating-point noise from raising an alert on a constant metric.
ALERT_EPSILON = 1e-9

MAX_GAP_SECONDS = 6 * SECONDS_PER_HOUR

MIN_ROUTE_TRIPS = 8
IQR_MULTIPLIER = 1.5


def daily_alerts(trips: DataFrame) -> DataFrame:
    """Flag anomalies in each table's daily row count and ``passenger_count`` completeness.

    Only trips picked up in their batch's month are included. The rolling baseline covers the
    preceding four weeks, skips days without trips, and requires at least seven days of data.
    """
    daily_metrics = (
        trips.filter(picked_up_in_batch())
        .groupBy("table_name", F.to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.count("*").cast("double").alias("row_count"),
            (F.count("passenger_count") / F.count("*")).alias("passenger_completeness"),
        )
        .unpivot(["table_name", "pickup_date"], None, "metric_name", "metric")
    )
    baseline_window = (
        Window.partitionBy("table_name", "metric_name")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = F.count("metric").over(baseline_window) >= MIN_BASELINE_DAYS
    baseline = {
        "baseline_mean": F.when(has_baseline, F.avg("metric").over(baseline_window)),
        "baseline_stddev": F.when(
            has_baseline, F.stddev_samp("metric").over(baseline_window)
        ),
    }
    deviation = F.abs(F.col("metric") - F.col("baseline_mean"))
    threshold = F.col("baseline_stddev") * ALERT_DEVIATIONS + ALERT_EPSILON
    return daily_metrics.withColumns(baseline).withColumn(
        "alert", (deviation > threshold).eqNullSafe(True)
    )


def distribution_drift(
    trips: DataFrame, batches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance from the previous month's batch.

    ``batches`` lists the batches in ``trips``. Each month's histogram is used twice: as the current
    distribution, and as the baseline for the following month.
    """
    month_keys = ["vehicle_type", "index"]
    keys = [*month_keys, "column_name"]
    values = unpivot_columns(
        trips.withColumn("index", batch_month_index()), columns, "double", month_keys
    )
    histogram = materialize(value_counts(values, keys))
    month_offset = F.col("ahead")
    aligned_histograms = histogram.withColumn(
        "ahead", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "index": F.col("index") + month_offset,
            "now": F.col("count") * (1 - month_offset),
            "past": F.col("count") * month_offset,
        }
    )
    cdf_diff = F.try_divide("now_through", "now_total") - F.try_divide(
        "past_through", "past_total"
    )
    distances = (
        running_totals(aligned_histograms, keys, ["now", "past"], log_buckets())
        .groupBy(keys)
        .agg(
            F.max("now_total").alias("value_count"),
            F.max("past_total").alias("previous_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )

    indexed_batches = batches.withColumn("index", batch_month_index())
    month_window = Window.partitionBy("vehicle_type").orderBy("index")
    return (
        indexed_batches.withColumn(
            "follows", F.lag("index").over(month_window) == F.col("index") - 1
        )
        .filter("follows")
        .withColumn("column_name", F.explode(F.lit(list(columns))))
        .join(distances, keys, "left")
        .fillna(0, subset=["value_count", "previous_count"])
        .select(
            *BATCH_COLUMNS,
            "column_name",
            "value_count",
            "previous_count",
            "ks_distance",
        )
    )


def reporting_gaps(trips: DataFrame, max_silence: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps of more than ``max_silence`` seconds between a vendor's consecutive pickups.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    pickups are sorted. That is a few rows per day, even when the data is skewed to one vendor.
    """
    vendor_keys = ["table_name", "vendorid"]
    buckets = (
        trips.filter(F.col("vendorid").isNotNull() & picked_up_in_batch())
        .withColumn("second", epoch_seconds(F.col(PICKUP)))
        .groupBy(*vendor_keys, F.floor(F.col("second") / max_silence).alias("slot"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    return (
        buckets.withColumn(
            "before",
            F.lag("last").over(Window.partitionBy(vendor_keys).orderBy("slot")),
        )
        .select(
            *vendor_keys,
            from_epoch_seconds(F.col("before")).alias("gap_start"),
            from_epoch_seconds(F.col("first")).alias("gap_end"),
            (F.col("first") - F.col("before")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > max_silence)
    )


def duration_outliers(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Find trip duration outliers using Tukey's fences on each route's exact quartiles.

    The fences are materialized before the join so that their size is known. If they are small
    enough to broadcast, the join avoids shuffling the trips.
    """
    durations = trips.filter(all_not_null(TRIP_KEY)).select(
        "table_name", *TRIP_KEY, duration_seconds().alias("duration_seconds")
    )
    quartiles = exact_quantiles(
        durations.withColumnRenamed("duration_seconds", "value"),
        ROUTE,
        {"q1": 0.25, "q3": 0.75},
        linear_buckets(4 * SECONDS_PER_HOUR),
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    fences = quartiles.filter(F.col("value_count") >= min_trips).select(
        *ROUTE,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    return (
        durations.join(broadcast_if_small(materialize(fences)), ROUTE)
        .filter(
            ~F.col("duration_seconds").between(
                F.col("lower_fence"), F.col("upper_fence")
            )
        )
        .select(*durations.columns, "lower_fence", "upper_fence")
    )
