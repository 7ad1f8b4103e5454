"""Streaming aggregation and deduplication of trips.

Each ``update_*`` function processes the data received since its last run and returns the stored
result. Partial aggregation runs before the shuffle, so a hot key costs one row per task, and only
updated rows are written. Aggregation state grows with the number of hours, files and boroughs, not
with the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import day_label, hour_start, month_label
from farelake.functions.exact import exact_sum, rounded_mean
from farelake.layouts import (
    ALL_LAYOUTS,
    DROPOFF,
    METERED,
    PICKUP,
    ROUTE,
    TRIP_KEY,
    YELLOW,
    TripLayout,
    to_schema_ddl,
)
from farelake.operators.frames import all_not_null
from farelake.operators.trips import in_period, is_valid_trip, with_batch_columns
from farelake.operators.zones import with_borough
from farelake.reports.from_summary import MIN_ROUTE_TRIPS
from farelake.runtime.task_memory import limit_task_size
from farelake.streaming.runner import StreamJob, TripFeed

PICKUP_FEED = TripFeed(METERED, [PICKUP, "pulocationid", "passenger_count"])
DEFECT_FEED = TripFeed(ALL_LAYOUTS, ["source_path", *TRIP_KEY])
REVENUE_FEED = TripFeed(METERED, ["source_path", *TRIP_KEY, "total_amount"])

ALERT_DROPPED_PERCENT = 5

# Use few state stores: state is small relative to the input, and each writes files every micro-batch.
CORES_PER_STATE_STORE = 16


def _upsert_aggregate(
    job: StreamJob,
    name: str,
    totals: DataFrame,
    key_cols: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the stored table ``name``."""
    table = job.table(name, to_schema_ddl(dict(totals.dtypes)), [partition_col])
    state_partitions = max(
        2, job.spark.sparkContext.defaultParallelism // CORES_PER_STATE_STORE
    )
    job.run(
        totals,
        lambda changes, batch_id: table.upsert(changes, key_cols, batch_id),
        state_partitions,
    )
    return table.read()


def update_hourly_pickups(job: StreamJob, zones: DataFrame) -> DataFrame:
    """Count metered trips and passengers per wall-clock hour and pickup borough, including late data."""
    key_cols = ["hour_start", "pickup_borough"]
    pickups = job.read_trips(PICKUP_FEED).filter(all_not_null([PICKUP, "pulocationid"]))
    totals = (
        with_borough(pickups, zones, "pulocationid", "pickup_borough")
        .withColumn("hour_start", hour_start(F.col(PICKUP)))
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("trips"),
            exact_sum(F.col("passenger_count")).alias("passengers"),
        )
        .withColumn("pickup_month", month_label(F.col("hour_start")))
    )
    return _upsert_aggregate(
        job, "hourly-pickups", totals, key_cols, "pickup_month"
    ).drop("pickup_month")


def update_file_defects(job: StreamJob) -> DataFrame:
    """Count the rows per file that the monthly filter would drop, setting ``alert`` above 5%."""
    key_cols = ["table_name", "source_path"]
    has_timestamps = all_not_null([PICKUP, DROPOFF])
    exceeds_threshold = (
        F.col("dropped_rows") * 100 > F.col("row_count") * ALERT_DROPPED_PERCENT
    )
    totals = (
        with_batch_columns(job.read_trips(DEFECT_FEED), keep_misfiled=True)
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~has_timestamps).alias("null_time_rows"),
            F.count_if(~all_not_null(ROUTE)).alias("null_location_rows"),
            F.count_if(has_timestamps & ~in_period().eqNullSafe(True)).alias(
                "off_period_rows"
            ),
            F.count_if(~is_valid_trip().eqNullSafe(True)).alias("dropped_rows"),
        )
        .withColumn("alert", exceeds_threshold)
    )
    return _upsert_aggregate(job, "file-defects", totals, key_cols, "table_name")


def update_route_revenue(job: StreamJob, zones: DataFrame) -> DataFrame:
    """Average the revenue of valid metered trips per vehicle type and high-volume borough pair.

    Low-volume routes stay in the streaming state, so their earlier trips are included once they
    exceed ``MIN_ROUTE_TRIPS``.
    """
    borough_cols = ["pickup_borough", "dropoff_borough"]
    key_cols = ["vehicle_type", *borough_cols]
    trips = with_batch_columns(job.read_trips(REVENUE_FEED)).filter(
        is_valid_trip() & F.isnotnull("total_amount")
    )
    for location_col, borough_col in zip(ROUTE, borough_cols):
        trips = with_borough(trips, zones, location_col, borough_col)
    totals = (
        trips.groupBy(key_cols)
        .agg(
            F.count("*").alias("trips"),
            rounded_mean(F.col("total_amount")).alias("avg_revenue_per_trip"),
        )
        .filter(F.col("trips") > MIN_ROUTE_TRIPS)
    )
    return _upsert_aggregate(job, "route-revenue", totals, key_cols, "vehicle_type")


def update_distinct_trips(job: StreamJob, layout: TripLayout = YELLOW) -> DataFrame:
    """Deduplicate trip records across all source files, no matter how late a duplicate arrives.

    Rows are deduplicated against the output table. Spark's streaming deduplication would keep a
    second copy of it as state and send all duplicates of a hot key to one task. Each micro-batch is
    compared only with the pickup-day partitions it affects.
    """
    column_types = {
        name: dtype for name, dtype in layout.columns.items() if name != "source_path"
    }
    schema = to_schema_ddl({**column_types, "pickup_day": "string"})
    table = job.table("distinct-trips", schema, ["pickup_day"])
    raw_stream = job.read(layout.table, layout.schema)
    stream = raw_stream.withColumn("pickup_day", day_label(F.col(layout.pickup)))
    with limit_task_size(job.spark):
        job.run(
            stream.select(table.columns),
            lambda df, _batch_id: table.append_distinct(df),
        )
    return table.read().drop("pickup_day")
