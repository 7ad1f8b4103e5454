"""Readers for source tables, each a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.layouts import ALL_LAYOUTS, TripLayout
from farelake.operators.frames import union_tables
from farelake.operators.trips import normalize, with_batch_columns
from farelake.runtime.session import run_concurrently
from farelake.sources.zones import ZONE_SCHEMA

TRIP_TABLES = [layout.table for layout in ALL_LAYOUTS]
ZONE_TABLE = "zone_lookup"
UPLOAD_TABLE = "upload_events"
UPLOAD_SCHEMA = "message_id bigint, sent_at timestamp_ntz, payload string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables concurrently with inferred schemas, and return them keyed by name."""
    names = list(names)
    dfs = run_concurrently(
        spark, (partial(read_table, spark, data_dir, name) for name in names)
    )
    return dict(zip(names, dfs))


def read_deliveries(
    spark: SparkSession, data_dir: str, layouts: Iterable[TripLayout] = ALL_LAYOUTS
) -> dict[str, DataFrame]:
    """Read each trip table with its layout's schema, and return them keyed by name."""
    return {
        layout.table: spark.read.schema(layout.schema).parquet(
            table_path(data_dir, layout.table)
        )
        for layout in layouts
    }


def read_trips(
    spark: SparkSession, data_dir: str, layouts: Iterable[TripLayout] = ALL_LAYOUTS
) -> DataFrame:
    """Read, normalise and union the trip tables, tagging rows with their source ``table_name``."""
    source_tables = read_deliveries(spark, data_dir, layouts)
    return union_tables({name: normalize(df) for name, df in source_tables.items()})


def read_batched_trips(
    spark: SparkSession, data_dir: str, layouts: Iterable[TripLayout] = ALL_LAYOUTS
) -> DataFrame:
    """Read trips with :func:`read_trips`, add the batch columns and drop misfiled rows."""
    return with_batch_columns(read_trips(spark, data_dir, layouts))


def read_zones(spark: SparkSession, data_dir: str, name: str = ZONE_TABLE) -> DataFrame:
    """Read a version of the zone lookup, with all columns as strings."""
    return spark.read.schema(ZONE_SCHEMA).parquet(table_path(data_dir, name))


def read_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read upload notifications, leaving their JSON payloads unparsed."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(table_path(data_dir, UPLOAD_TABLE))
