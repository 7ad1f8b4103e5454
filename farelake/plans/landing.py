"""Ingest source tables into the raw layer.

A delivery is the rows of one table that share a ``source_path``. It is written to a staging folder,
moved into its batch folder in one operation, and only then recorded in the manifest. Deliveries
with no matching manifest entry are landed again, so an interrupted run completes on retry.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch
from farelake.functions.names import column
from farelake.layouts import TripLayout
from farelake.operators.frames import union_tables
from farelake.operators.joins import broadcast_if_small
from farelake.operators.trips import with_batch_columns
from farelake.runtime import files
from farelake.runtime.session import run_concurrently
from farelake.runtime.task_memory import write_partitioned
from farelake.runtime.workspace import checkpoint, materialize
from farelake.sources import tables
from farelake.sources.batch_folders import batch_folder
from farelake.sources.lake import Lake
from farelake.sources.manifest import (
    DELIVERY,
    landing_folder,
    get_manifest_table,
    read_recorded_deliveries,
)
from farelake.sources.raw import read_raw_trips, read_rejected
from farelake.sources.zones import write_zone_csv

log = logging.getLogger(__name__)


def _source_path_hash() -> Column:
    return F.xxhash64("source_path")


def _build_inventory(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``delivery`` with its batch, ``row_count`` and content ``checksum``."""

    def compute_file_stats(rows: DataFrame) -> DataFrame:
        # Use signed 32-bit hashes to keep the sum well below the overflow limit.
        checksum = F.sum(F.hash(*map(column, rows.columns))).alias("checksum")
        return rows.groupBy("source_path").agg(
            F.count("*").alias("row_count"), checksum
        )

    file_stats = union_tables(
        {name: compute_file_stats(rows) for name, rows in deliveries.items()}
    )
    delivery_id = F.format_string("%s-%016x", "table_name", _source_path_hash())
    return with_batch_columns(
        file_stats.withColumns({"key": _source_path_hash(), DELIVERY: delivery_id}),
        keep_misfiled=True,
    )


def _with_versions(inventory: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each delivery's next ``version``, or null if it matches its latest manifest entry."""
    latest = F.max(F.struct("version", "row_count", "checksum")).alias("latest")
    is_unchanged = F.expr("latest.row_count = row_count AND latest.checksum = checksum")
    next_version = F.when(is_unchanged, None).otherwise(
        F.zeroifnull("latest.version") + 1
    )
    joined = inventory.join(manifest.groupBy(DELIVERY).agg(latest), DELIVERY, "left")
    return joined.withColumn("version", next_version).drop("latest")


def _write_staging(rows: DataFrame, folder: str) -> None:
    write_partitioned(rows.withColumn("_key", _source_path_hash()), "_key", folder)


def _publish_delivery(
    spark: SparkSession, delivery: Row, staging_path: str, lake: Lake
) -> None:
    """Move a staged delivery into place, archiving any previous version under ``superseded``."""
    folder = (
        lake.rejected
        if delivery.year is None
        else batch_folder(lake.raw, Batch.of(delivery))
    )
    target_path = f"{folder}/{DELIVERY}={delivery[DELIVERY]}"
    if delivery.year is None:
        log.info(
            "%s names no period and goes to %s", delivery.source_path, lake.rejected
        )
    if files.exists(spark, target_path):
        archive_path = f"{landing_folder(lake.raw)}/superseded/{delivery[DELIVERY]}-{uuid.uuid4().hex}"
        log.warning(
            "%s is landed anew; its earlier rows are now in %s",
            delivery.source_path,
            archive_path,
        )
        files.move(spark, target_path, archive_path)
    files.move(
        spark, f"{staging_path}/{delivery.table_name}/_key={delivery.key}", target_path
    )


def land_deliveries(
    spark: SparkSession, deliveries: Mapping[str, DataFrame], lake: Lake
) -> list[Batch]:
    """Write each table's rows unchanged to their raw batch folders, and return those batches.

    Misfiled rows go to the reject folder, which must be on the same file system. Landing is
    idempotent: identical rows are a no-op, changed rows under an existing path replace that file's
    rows, and a new file never overwrites another. Rows are written without a shuffle, so a large
    batch cannot cause shuffle skew. Table names must be simple identifiers.
    """
    manifest = get_manifest_table(spark, lake.raw)
    staging_path = f"{landing_folder(lake.raw)}/staging-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, staging_path)

    def stage_tables(pending: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            spark,
            (
                partial(_write_staging, pending[name], f"{staging_path}/{name}")
                for name in pending
            ),
        )

    def get_changed_rows(name: str) -> DataFrame:
        changed = inventory.filter(
            F.isnotnull("version") & (F.col("table_name") == name)
        )
        return deliveries[name].join(broadcast_if_small(changed), "source_path", "semi")

    inventory = _with_versions(_build_inventory(deliveries), manifest.read())
    if manifest.is_new():
        jobs = [partial(checkpoint, inventory), partial(stage_tables, deliveries)]
        inventory, _ = run_concurrently(spark, jobs)
    else:
        inventory = materialize(inventory)
        stage_tables({name: get_changed_rows(name) for name in deliveries})

    batches = set()
    for delivery in inventory.coalesce(1).toLocalIterator():
        if delivery.version:
            _publish_delivery(spark, delivery, staging_path, lake)
        if delivery.year is not None:
            batches.add(Batch.of(delivery))
    manifest.append(inventory.filter(F.isnotnull("version")))
    return sorted(batches)


def landed_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each delivery's row count in the lake and the batch it is stored under."""
    landed = read_raw_trips(spark, lake.raw).withColumn("status", F.lit("landed"))
    rejected = read_rejected(spark, lake).withColumn("status", F.lit("rejected"))
    group_columns = ["source_path", "status", *BATCH_COLUMNS]
    return (
        landed.unionByName(rejected, allowMissingColumns=True)
        .groupBy(DELIVERY, *group_columns)
        .agg(F.count("*").alias("row_count"))
        .join(
            read_recorded_deliveries(spark, lake.raw).select(DELIVERY, "table_name"),
            DELIVERY,
            "left",
        )
        .select("table_name", *group_columns, "row_count")
    )


def land_tables(
    spark: SparkSession, data_dir: str, lake: Lake, layouts: Iterable[TripLayout]
) -> list[Batch]:
    """Land a data folder's trips, and its zone lookup if the lake has none; return the batches."""
    jobs = [
        partial(
            land_deliveries,
            spark,
            tables.read_deliveries(spark, data_dir, layouts),
            lake,
        )
    ]
    if files.exists(spark, lake.zones):
        log.info("keeping the zone lookup at %s", lake.zones)
    else:
        jobs.append(
            partial(write_zone_csv, tables.read_zones(spark, data_dir), lake.zones)
        )
    return run_concurrently(spark, jobs)[0]
