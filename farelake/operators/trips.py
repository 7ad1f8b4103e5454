"""Normalize raw trips, assign batches, filter, and enrich with duration and boroughs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, batch_columns, extract_period
from farelake.functions.clock import seconds_between
from farelake.layouts import (
    ALL_LAYOUTS,
    DROPOFF,
    NORMALISED_COLUMNS,
    PICKUP,
    ROUTE,
    TRIP_KEY,
)
from farelake.operators.frames import all_not_null
from farelake.operators.zones import with_boroughs

_SOURCE_NAMES = {
    PICKUP: list(dict.fromkeys(layout.pickup for layout in ALL_LAYOUTS)),
    DROPOFF: list(dict.fromkeys(layout.dropoff for layout in ALL_LAYOUTS)),
}


def normalize(df: DataFrame, *passthrough: str) -> DataFrame:
    """Normalize any trip layout to the common schema, preserving the ``passthrough`` columns.

    Pickup and dropoff timestamps are resolved from any layout's column names. Other columns are
    matched by exact name or set to null, so ``trip_miles`` is never mapped to ``trip_distance``.
    """
    input_names = {name.lower() for name in df.columns}

    def build_expr(name: str, dtype: str) -> str:
        sources = [
            source
            for source in _SOURCE_NAMES.get(name, [name])
            if source in input_names
        ]
        return f"CAST(coalesce({', '.join(sources) or 'NULL'}) AS {dtype}) AS {name}"

    return df.selectExpr(
        *passthrough, *(build_expr(*item) for item in NORMALISED_COLUMNS.items())
    )


def with_batch_columns(df: DataFrame, keep_misfiled: bool = False) -> DataFrame:
    """Add ``vehicle_type``, ``year`` and ``month`` from ``source_path``.

    Rows whose path contains no period are considered misfiled. They are dropped unless
    ``keep_misfiled`` is set, in which case their batch columns are null.
    """
    # Spark would inline a plain column's regex into every downstream filter. It cannot push these
    # filters below a generator, so using explode evaluates the regex once per row.
    period = F.col("_period")
    tagged = df.withColumn(
        "_period", F.explode(F.array(extract_period(F.col("source_path"))))
    )
    if not keep_misfiled:
        tagged = tagged.filter(period != "")
    return tagged.withColumns(batch_columns(F.col("source_path"), period)).drop(
        "_period"
    )


def count_rows_per_file(df: DataFrame, keep_misfiled: bool = False) -> DataFrame:
    """Return the ``row_count`` and batch of each ``source_path``, parsing each path only once."""
    counts = df.groupBy("source_path").agg(F.count("*").alias("row_count"))
    return with_batch_columns(counts, keep_misfiled)


def distinct_batches(df: DataFrame) -> DataFrame:
    """Return the distinct batches parsed from ``source_path``."""
    return count_rows_per_file(df).select(BATCH_COLUMNS).distinct()


def _in_batch_year(timestamp_column: str) -> Column:
    return F.year(timestamp_column) == F.col("year").cast("int")


def _in_batch_month(timestamp_column: str) -> Column:
    return F.month(timestamp_column) == F.col("month").cast("int")


def in_period() -> Column:
    """Return true where the pickup year and dropoff month match the batch.

    The pickup month and dropoff year are not checked, so a trip belongs to the month in which it
    ends, and one that crosses a year boundary belongs to no batch.
    """
    return _in_batch_year(PICKUP) & _in_batch_month(DROPOFF)


def picked_up_in_batch() -> Column:
    """Return true where the pickup falls in the batch's year and month."""
    return _in_batch_year(PICKUP) & _in_batch_month(PICKUP)


def is_valid_trip() -> Column:
    """Return true for trips that pass the monthly job's filter: in period, with both location ids."""
    return all_not_null(TRIP_KEY) & in_period()


def drop_reason(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Return the first reason the monthly job drops a row, or null for a valid trip."""
    return (
        F.when(F.col("year").isNull(), "no_batch")
        .when(~all_not_null([pickup, dropoff]), "null_time")
        .when(~_in_batch_year(pickup), "pickup_year")
        .when(~_in_batch_month(dropoff), "dropoff_month")
        .when(~all_not_null(ROUTE), "null_location")
    )


def duration_seconds() -> Column:
    """Return the wall-clock trip duration in whole seconds, which may be zero or negative."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, and ``trip_duration`` in unrounded minutes."""
    with_seconds = trips.withColumn("duration_seconds", duration_seconds())
    return with_seconds.withColumn("trip_duration", F.col("duration_seconds") / 60)


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return valid trips with their duration and pickup and dropoff boroughs, without a shuffle."""
    return with_boroughs(with_duration(trips.filter(is_valid_trip())), zones)
