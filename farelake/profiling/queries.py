"""Profiling queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.layouts import ALL_LAYOUTS, DROPOFF, PICKUP, TRIP_KEY
from farelake.operators.frames import union_tables
from farelake.profiling import describe, overview, sketches
from farelake.runtime.workspace import create_workspace
from farelake.sources import tables

_DATASETS = [*tables.TRIP_TABLES, tables.ZONE_TABLE]


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the trip tables and the zone lookup."""
    datasets = tables.read_tables(spark, data_dir, _DATASETS)
    return union_tables({name: overview.shape(df) for name, df in datasets.items()})


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the two earliest rows of each trip table, regardless of storage order."""
    deliveries = tables.read_deliveries(spark, data_dir)
    previews = {}
    for layout in ALL_LAYOUTS:
        keys_df = deliveries[layout.table].select(*layout.key, "source_path")
        previews[layout.table] = overview.head(keys_df.toDF(*TRIP_KEY, "source_path"))
    return union_tables(previews)


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of every string column with their frequencies."""
    datasets = tables.read_tables(spark, data_dir, _DATASETS)
    return union_tables(
        {
            name: overview.text_values(df.drop("source_path"))
            for name, df in datasets.items()
        }
    )


def profile_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's min and max timestamps, to detect rows outside its month."""
    time_columns = {"pickup": PICKUP, "dropoff": DROPOFF}
    return overview.compute_column_ranges(
        tables.read_trips(spark, data_dir), time_columns, ["table_name", "source_path"]
    )


def profile_describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every numeric column of the trip tables, with exact quartiles."""
    return describe.describe_numeric_columns(
        tables.read_tables(spark, data_dir, tables.TRIP_TABLES)
    )


def profile_describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every timestamp column of the trip tables, with exact quartiles."""
    return describe.describe_timestamp_columns(
        tables.read_tables(spark, data_dir, tables.TRIP_TABLES)
    )


def approx_describe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column of the trip tables in a single scan."""
    return sketches.estimate_quartiles(
        tables.read_tables(spark, data_dir, tables.TRIP_TABLES)
    )


def approx_route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration for every zone pair."""
    return sketches.estimate_travel_times(tables.read_trips(spark, data_dir))


def approx_distinct_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per batch and use them to estimate distinct trips per month and overall."""
    sketch_store = sketches.TripKeySketches(
        spark, f"{create_workspace(spark, 'sketches')}/trip-keys"
    )
    sketch_store.add(tables.read_batched_trips(spark, data_dir))
    return sketch_store.estimates()
