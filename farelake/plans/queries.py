"""End-to-end runs of the ETL jobs on a folder of source tables.

Each function runs in its own scratch lake and returns the output that the job wrote there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_SCHEMA, Batch, in_batches
from farelake.functions.exact import exact_sum
from farelake.layouts import ALL_LAYOUTS, METERED, TRIP_KEY, TripLayout
from farelake.operators.frames import union_tables
from farelake.operators.summary import reconcile
from farelake.operators.trips import (
    distinct_batches,
    enrich,
    normalize,
    with_batch_columns,
)
from farelake.plans import cleaning, landing
from farelake.plans.backfill import backfill
from farelake.plans.gate import publish_if_valid
from farelake.plans.late_trips import PickupMonthTotals, compute_delivery_totals
from farelake.plans.monthly import run_file_etl, run_monthly_etl
from farelake.plans.restate import restate
from farelake.plans.snapshot import write_summary, materialize_summary
from farelake.runtime.session import run_concurrently
from farelake.runtime.workspace import checkpoint, create_workspace, materialize
from farelake.sources import tables
from farelake.sources.lake import Lake, scratch_lake
from farelake.sources.manifest import read_recorded_deliveries
from farelake.sources.stage import StageTable

_FILE_RUN_SCHEMA = (
    f"table_name string, source_path string, outcome string, {BATCH_SCHEMA}, raw_rows bigint, "
    "quality_status string, stage_rows bigint, total_trips bigint, total_trip_distance double"
)


def land_raw_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip tables into the raw layer, then count each file's rows in the lake."""
    with scratch_lake(spark) as lake:
        landing.land_deliveries(spark, tables.read_deliveries(spark, data_dir), lake)
        return landing.landed_files(spark, lake)


def monthly_trip_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the metered trips, run the monthly job on every batch, and read the stored summary."""
    with scratch_lake(spark) as lake:
        run_monthly_etl(
            spark, lake, landing.land_tables(spark, data_dir, lake, METERED)
        )
        return checkpoint(StageTable.of(spark, lake).read())


def single_file_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on each metered file separately, and report each run's output."""
    with scratch_lake(spark) as lake:
        batches = landing.land_tables(spark, data_dir, lake, METERED)
        deliveries = materialize(read_recorded_deliveries(spark, lake.raw))

        def load_batch_files(batch: Batch) -> None:
            for file in deliveries.filter(in_batches([batch])).toLocalIterator():
                _report_file_run(spark, lake, file).write.parquet(
                    f"{lake.live}/{file.delivery}"
                )

        run_concurrently(spark, (partial(load_batch_files, batch) for batch in batches))
        rejected = deliveries.filter(F.isnull("year")).withColumn(
            "outcome", F.lit("no_period")
        )
        rejected.write.parquet(f"{lake.live}/refused")
        return spark.read.schema(_FILE_RUN_SCHEMA).parquet(
            lake.live, recursiveFileLookup=True
        )


def _report_file_run(spark: SparkSession, lake: Lake, file: Row) -> DataFrame:
    """Load one file and return the run metadata with the stage table totals for its batch."""
    folder, _, file_name = file.source_path.rpartition("/")
    result = run_file_etl(spark, lake, folder, file_name, table_name=file.table_name)
    run_metadata = {
        **file.asDict(),
        "outcome": "loaded",
        "raw_rows": result.row_counts["raw"],
        "quality_status": result.statuses[Batch.of(file)],
    }
    batch_summary = StageTable.of(spark, lake).read_batch(Batch.of(file))
    return batch_summary.agg(
        *(F.lit(value).alias(name) for name, value in run_metadata.items()),
        F.count("*").alias("stage_rows"),
        F.zeroifnull(F.sum("total_trips")).alias("total_trips"),
        F.zeroifnull(exact_sum(F.col("total_trip_distance"))).alias(
            "total_trip_distance"
        ),
    )


def backfill_all_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary of all four vehicle types, stopping halfway and resuming."""
    with scratch_lake(spark) as lake:
        batches = landing.land_tables(spark, data_dir, lake, ALL_LAYOUTS)
        backfill(spark, lake, stop_after=len(batches) // 2)
        backfill(spark, lake)
        return checkpoint(StageTable.of(spark, lake).read())


def gate_stage_on_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metered batches that pass the quality gate, hold the rest, and return decisions."""
    trips = tables.read_trips(spark, data_dir, METERED)
    enriched = enrich(with_batch_columns(trips), tables.read_zones(spark, data_dir))
    with scratch_lake(spark) as lake:
        return checkpoint(publish_if_valid(enriched, distinct_batches(trips), lake))


def reconcile_stage_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's source row count and revenue with the stored summary."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    return reconcile(
        trips, tables.read_zones(spark, data_dir), materialize_summary(spark, data_dir)
    )


def restate_after_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, restate it using ``zone_lookup_next``, and return the changed rows."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    next_zones = tables.read_zones(spark, data_dir, "zone_lookup_next")
    with scratch_lake(spark) as lake:
        return checkpoint(
            restate(write_summary(spark, data_dir, lake), trips, next_zones)
        )


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each month's delivery into totals by pickup month, then replay the last one."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    delivery_totals = checkpoint(
        compute_delivery_totals(trips, tables.read_zones(spark, data_dir))
    )
    totals_table = PickupMonthTotals(
        spark, f"{create_workspace(spark, 'late-trips')}/totals"
    )
    if deliveries := totals_table.merge_all(delivery_totals):
        totals_table.merge(delivery_totals, deliveries[-1])
    return totals_table.read()


def quarantine_dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows dropped by the monthly filter, and return them with their reasons."""
    quarantined = _clean_tables(
        spark, data_dir, ALL_LAYOUTS, cleaning.quarantine, "reason"
    )
    return quarantined.select("table_name", "source_path", *TRIP_KEY, "reason")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metered tables by trip key, then write and return the retained rows."""
    deduplicated = _clean_tables(
        spark, data_dir, METERED, cleaning.deduplicate, "removed_rows"
    )
    return deduplicated.select(
        "table_name", *TRIP_KEY, "source_path", "total_amount", "removed_rows"
    )


def _clean_tables(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[TripLayout],
    job: Callable[[DataFrame, TripLayout, str], DataFrame],
    added_column: str,
) -> DataFrame:
    """Run a cleaning job on each table in its source layout, and union the normalised results."""
    folder = create_workspace(spark, "cleaning")
    deliveries = tables.read_deliveries(spark, data_dir, layouts)
    jobs = (
        partial(job, deliveries[layout.table], layout, folder) for layout in layouts
    )
    results = zip(deliveries, run_concurrently(spark, jobs))
    return union_tables({name: normalize(df, added_column) for name, df in results})
