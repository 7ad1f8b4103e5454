"""Reports that need a finer grain than the summary table: zones, hours and individual trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.functions.clock import (
    SECONDS_PER_HOUR,
    iso_weekday,
    seconds_between,
    time_bucket,
)
from farelake.functions.exact import rounded_sum
from farelake.layouts import DROPOFF, PICKUP, ROUTE
from farelake.operators.ranks import exact_quantiles, linear_buckets
from farelake.operators.trips import duration_seconds, is_valid_trip
from farelake.operators.zones import with_borough, with_zone_label


def top_routes_by_revenue(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each batch's ``top_n`` zone pairs by revenue from valid trips, with zone names.

    Spark keeps only each task's top routes before shuffling by batch for the final ranking.
    """
    rank_window = Window.partitionBy(BATCH_COLUMNS).orderBy(F.desc("revenue"), *ROUTE)
    top_routes = (
        trips.filter(is_valid_trip() & F.col("total_amount").isNotNull())
        .groupBy(*BATCH_COLUMNS, *ROUTE)
        .agg(
            F.count("*").alias("trips"),
            rounded_sum(F.col("total_amount")).alias("revenue"),
        )
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
    )
    zone_cols = ["pickup_zone", "dropoff_zone"]
    for location_col, zone_col in zip(ROUTE, zone_cols):
        top_routes = with_zone_label(
            top_routes, zones, location_col, "zone_name", zone_col
        )
    return top_routes.select(
        *BATCH_COLUMNS, "revenue_rank", *ROUTE, *zone_cols, "trips", "revenue"
    )


def _get_valid_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_borough(
        trips.filter(is_valid_trip()), zones, "pulocationid", "pickup_borough"
    )


def hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate valid trips by vehicle type, pickup borough, weekday and hour.

    Returns each group's trip count and exact median duration in minutes.
    """
    keys = ["vehicle_type", "pickup_borough", "pickup_weekday", "pickup_hour"]
    durations = _get_valid_pickups(trips, zones).withColumns(
        {
            "pickup_weekday": iso_weekday(F.col(PICKUP)),
            "pickup_hour": F.hour(PICKUP),
            "value": duration_seconds(),
        }
    )
    medians = exact_quantiles(
        durations, keys, {"median": 0.5}, linear_buckets(SECONDS_PER_HOUR)
    )
    return medians.select(
        *keys,
        F.col("value_count").alias("trips"),
        (F.col("median") / 60).alias("median_duration"),
    )


def vehicle_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each vehicle type's share of valid trips per pickup borough and month.

    Trips with a null vendor are included.
    """
    borough_month_window = Window.partitionBy("year", "month", "pickup_borough")
    return (
        _get_valid_pickups(trips, zones)
        .groupBy(*BATCH_COLUMNS, "pickup_borough")
        .agg(F.count("*").alias("trips"))
        .withColumns(
            {
                "trip_share": F.col("trips")
                / F.sum("trips").over(borough_month_window),
                "is_leader": F.col("trips")
                == F.max("trips").over(borough_month_window),
            }
        )
    )


def waiting_times(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile wait in minutes per company and pickup borough.

    ``rides`` must use the ride-app schema. Each ride is counted once, and is excluded if either
    timestamp is null or the pickup precedes the request.
    """
    keys = ["license_num", "pickup_borough"]
    wait_times = (
        with_zone_label(rides, zones, "pulocationid", "borough", "pickup_borough")
        .withColumn("value", seconds_between(F.col("request_datetime"), F.col(PICKUP)))
        .filter(F.col("value") >= 0)
    )
    probabilities = {"median_wait": 0.5, "p90_wait": 0.9}
    wait_minutes = ((F.col(name) / 60).alias(name) for name in probabilities)
    quantiles = exact_quantiles(
        wait_times, keys, probabilities, linear_buckets(SECONDS_PER_HOUR)
    )
    return quantiles.select(*keys, F.col("value_count").alias("trips"), *wait_minutes)


def _merge_spans(
    spans: DataFrame, run: Sequence[str], into: Sequence[str]
) -> DataFrame:
    """Offset peaks by a running total partitioned by ``run``, then aggregate spans by ``into``.

    A time span has a ``net`` change in active trips and, if any trips start in it, a ``peak``
    relative to its start. Adding the net change of the partition's earlier spans makes peaks
    comparable.
    """
    preceding_net = F.sum("net").over(
        Window.partitionBy(*run).orderBy("begins")
    ) - F.col("net")
    peak = F.col("peak")
    top_peak = F.min(
        F.when(peak.isNotNull(), F.struct((-peak).alias("low"), "peak_at"))
    )
    return (
        spans.withColumn("peak", peak + preceding_net)
        .groupBy(*into)
        .agg(
            F.min("begins").alias("begins"),
            F.sum("net").alias("net"),
            F.sum("trips").alias("trips"),
            (-top_peak["low"]).alias("peak"),
            top_peak["peak_at"].alias("peak_at"),
        )
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per table and day, and when it first occurred.

    Concurrency is measured at each pickup. A trip is active from pickup (inclusive) to dropoff
    (exclusive). The running count is computed within each minute, then across the minutes of a day,
    then across days, so that no task has to sort more than one minute of trips.
    """
    is_pickup = F.col("side") == 0
    events = (
        trips.filter(F.col(DROPOFF) > F.col(PICKUP))
        .select(
            "table_name", F.posexplode(F.array(PICKUP, DROPOFF)).alias("side", "begins")
        )
        .groupBy("table_name", "begins")
        .agg(
            F.count_if(is_pickup).alias("trips"),
            F.sum(F.when(is_pickup, 1).otherwise(-1)).alias("net"),
        )
        .withColumns(
            {
                "peak": F.when(F.col("trips") > 0, F.col("net")),
                "peak_at": F.col("begins"),
                "pickup_date": F.to_date("begins"),
                "minute": time_bucket(F.col("begins"), 60),
            }
        )
    )
    day_keys = ["table_name", "pickup_date"]
    minute_spans = _merge_spans(
        events, run=[*day_keys, "minute"], into=[*day_keys, "minute"]
    )
    day_spans = _merge_spans(minute_spans, run=day_keys, into=day_keys)
    return (
        _merge_spans(day_spans, run=["table_name"], into=day_keys)
        .filter(F.col("trips") > 0)
        .select(*day_keys, "trips", F.col("peak").alias("peak_trips"), "peak_at")
    )
