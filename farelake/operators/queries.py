"""Monthly ETL steps and supporting queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.batches import BATCH_COLUMNS
from farelake.layouts import ALL_LAYOUTS, CANONICAL_COLUMNS, METERED, ROUTE, TRIP_KEY
from farelake.operators import uploads
from farelake.operators.duplicates import duplicate_groups
from farelake.operators.frames import union_tables
from farelake.operators.near_duplicates import near_duplicate_clusters
from farelake.operators.summary import step_row_counts
from farelake.operators.trips import enrich, with_batch_columns
from farelake.operators.zones import BOROUGH_PAIR, coverage_gaps, flag_zone_ids
from farelake.runtime.workspace import create_workspace
from farelake.sources import tables
from farelake.sources.zones import read_zone_csv, write_zone_csv


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all rows of the four trip layouts to one schema and add the batch columns."""
    trips = with_batch_columns(tables.read_trips(spark, data_dir), keep_misfiled=True)
    return trips.select("source_path", *BATCH_COLUMNS, *CANONICAL_COLUMNS)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips enriched with their duration and pickup and dropoff boroughs."""
    trips = tables.read_batched_trips(spark, data_dir)
    enriched = enrich(trips, tables.read_zones(spark, data_dir))
    return enriched.select(
        *BATCH_COLUMNS, *CANONICAL_COLUMNS, "trip_duration", *BOROUGH_PAIR
    )


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metered batch's rows at the six steps of the monthly job."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    return step_row_counts(trips, tables.read_zones(spark, data_dir))


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the zone lookup through CSV and flag ids that would drop or duplicate trips."""
    path = f"{create_workspace(spark, 'zones')}/lookup.csv"
    write_zone_csv(tables.read_zones(spark, data_dir), path)
    return flag_zone_ids(read_zone_csv(spark, path))


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location ids that the zone lookup does not resolve cleanly, with trip counts."""
    return coverage_gaps(
        tables.read_trips(spark, data_dir), tables.read_zones(spark, data_dir)
    )


def upload_job_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload event to monthly job arguments or a rejection reason."""
    return uploads.job_arguments(tables.read_upload_events(spark, data_dir))


def reconcile_uploads_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip files that never triggered a run, and upload events with no matching file."""
    events = tables.read_upload_events(spark, data_dir)
    return uploads.reconcile_uploads(events, tables.read_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's duplicate trip keys, distinguishing exact duplicates from conflicts."""
    trip_tables = tables.read_tables(spark, data_dir, tables.TRIP_TABLES)
    return union_tables(
        {
            layout.table: duplicate_groups(
                trip_tables[layout.table].withColumnsRenamed(
                    dict(zip(layout.key, TRIP_KEY))
                ),
                TRIP_KEY,
            )
            for layout in ALL_LAYOUTS
        }
    )


def near_duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of near-duplicate metered trips with timestamps a few seconds apart."""
    match_keys = ["table_name", "vendorid", *ROUTE, "trip_distance"]
    return near_duplicate_clusters(
        tables.read_trips(spark, data_dir, METERED), match_keys
    )
