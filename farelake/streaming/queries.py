"""Entry points that replay source tables through each streaming job over several runs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.layouts import METERED, YELLOW
from farelake.plans import landing
from farelake.runtime import files
from farelake.runtime.workspace import checkpoint
from farelake.sources import tables
from farelake.sources.lake import scratch_lake
from farelake.streaming import trips
from farelake.streaming.frequent_routes import ROUTE_FEED, update_frequent_routes
from farelake.streaming.ingest import ingest_new_files
from farelake.streaming.ledger import update_upload_ledger
from farelake.streaming.refunds import REFUND_FEED, update_refund_matches
from farelake.streaming.replay import replay
from farelake.streaming.runner import TripFeed
from farelake.streaming.triggered import UploadTrigger


def _read_notifications(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {tables.UPLOAD_TABLE: tables.read_upload_events(spark, data_dir)}


def _read_feed_tables(
    spark: SparkSession, data_dir: str, feed: TripFeed
) -> dict[str, DataFrame]:
    source_tables = tables.read_deliveries(spark, data_dir, feed.layouts)
    return {
        layout.table: source_tables[layout.table].select(feed.delivered_columns(layout))
        for layout in feed.layouts
    }


def upload_triggered_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the metered trips and load each batch from the file in its latest valid notification."""
    events = _read_notifications(spark, data_dir)
    with scratch_lake(spark) as lake:
        landing.land_tables(spark, data_dir, lake, METERED)
        summary = replay(
            spark, events, lambda job: UploadTrigger(job, lake).update(), increments=2
        )
        return checkpoint(summary)


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the metered files in two runs, splitting a monthly batch across them if possible."""
    with scratch_lake(spark) as lake:
        pending_lake = replace(lake, raw=f"{lake.raw}-to-come")
        landing.land_tables(spark, data_dir, pending_lake, METERED)
        paths = files.list_matching(spark, pending_lake.raw, "*/year=*/month=*/*")
        batch_dirs = [path.rpartition("/")[0] for path in paths]
        split_points = [
            i for i in range(1, len(paths)) if batch_dirs[i - 1] == batch_dirs[i]
        ]
        split_index = (
            split_points[len(split_points) // 2] if split_points else len(paths) // 2
        )
        for run_paths in (paths[:split_index], paths[split_index:]):
            for path in run_paths:
                files.move(spark, f"{pending_lake.raw}/{path}", f"{lake.raw}/{path}")
            summary = ingest_new_files(spark, lake)
        return checkpoint(summary)


def stream_upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ledger of every object referenced by the upload notifications."""
    return replay(spark, _read_notifications(spark, data_dir), update_upload_ledger)


def stream_hourly_borough_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate metered pickups by hour and borough."""
    update_fn = partial(
        trips.update_hourly_pickups, zones=tables.read_zones(spark, data_dir)
    )
    return replay(
        spark, _read_feed_tables(spark, data_dir, trips.PICKUP_FEED), update_fn
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate yellow trip records within and across micro-batches."""
    yellow_tables = tables.read_deliveries(spark, data_dir, [YELLOW])
    return replay(spark, yellow_tables, trips.update_distinct_trips)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count invalid rows per file and flag files with a high drop rate."""
    return replay(
        spark,
        _read_feed_tables(spark, data_dir, trips.DEFECT_FEED),
        trips.update_file_defects,
    )


def stream_route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update average revenue per trip for high-volume borough pairs ahead of the monthly job."""
    update_fn = partial(
        trips.update_route_revenue, zones=tables.read_zones(spark, data_dir)
    )
    return replay(
        spark, _read_feed_tables(spark, data_dir, trips.REVENUE_FEED), update_fn
    )


def stream_match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original charges and report unmatched refunds."""
    return replay(
        spark, _read_feed_tables(spark, data_dir, REFUND_FEED), update_refund_matches
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent yellow taxi routes using a fixed-size summary."""
    return replay(
        spark, _read_feed_tables(spark, data_dir, ROUTE_FEED), update_frequent_routes
    )
