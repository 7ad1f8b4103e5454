"""Read trip files from the raw layer, deriving batch columns from their partition folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA, Batch
from farelake.layouts import TripLayout, columns_for_vehicle_type
from farelake.operators.frames import create_empty_df, create_string_df, union_all
from farelake.operators.trips import normalize
from farelake.runtime import files
from farelake.runtime.session import run_concurrently
from farelake.sources.batch_folders import (
    batch_folder,
    group_by_vehicle_type,
    list_batches,
    list_paths_outside_batches,
    vehicle_type_folder,
)
from farelake.sources.drift import read_with_schema_drift
from farelake.sources.lake import Lake
from farelake.sources.manifest import DELIVERY, read_recorded_deliveries
from farelake.sources.stored import StoredTable

_PARTITION_COLUMNS = ["year", "month", DELIVERY]


def _read_vehicle_type(
    spark: SparkSession,
    raw_root: str,
    vehicle_type: str,
    paths: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Read one vehicle type's files or folders as ``columns``, plus batch and ``delivery``.

    Each file is read with its own schema and then cast. A missing ``source_path`` defaults to the
    file's path in the raw layer.
    """
    df = read_with_schema_drift(
        spark,
        vehicle_type_folder(raw_root, vehicle_type),
        paths,
        columns,
        _PARTITION_COLUMNS,
    )
    file_name = files.decode_uri(F.col("file_name"))
    file_path = F.format_string("raw/%s/year=%s/month=%s/%s", *BATCH_COLUMNS, file_name)
    return (
        df.withColumn("vehicle_type", F.lit(vehicle_type))
        .withColumn("source_path", F.coalesce("source_path", file_path))
        .drop("file_name")
    )


def read_raw_paths(
    spark: SparkSession, raw_root: str, paths: Iterable[tuple[Batch, str]]
) -> DataFrame:
    """Read and normalize trips from files or folders given as ``(batch, path)`` pairs."""
    paths_by_type: dict[str, list[str]] = {}
    for batch, path in sorted(set(paths)):
        paths_by_type.setdefault(batch.vehicle_type, []).append(path)

    def read_type(vehicle_type: str) -> DataFrame:
        return _read_vehicle_type(
            spark,
            raw_root,
            vehicle_type,
            paths_by_type[vehicle_type],
            columns_for_vehicle_type(vehicle_type),
        )

    passthrough_columns = [*BATCH_COLUMNS, DELIVERY]
    dfs = run_concurrently(
        spark, (partial(read_type, vehicle_type) for vehicle_type in paths_by_type)
    )
    return union_all(
        normalize(df, *passthrough_columns)
        for df in dfs or [create_string_df(spark, passthrough_columns, [])]
    )


def read_raw_trips(
    spark: SparkSession, raw_root: str, batches: Iterable[Batch] | None = None
) -> DataFrame:
    """Read normalized trips for ``batches`` (all by default), skipping any without a folder."""
    existing_batches = set(list_batches(spark, raw_root))
    selected_batches = (
        existing_batches if batches is None else existing_batches.intersection(batches)
    )
    return read_raw_paths(
        spark,
        raw_root,
        ((batch, batch_folder(raw_root, batch)) for batch in selected_batches),
    )


def read_raw_layout(
    spark: SparkSession, raw_root: str, layout: TripLayout
) -> DataFrame:
    """Read a single-layout raw layer as one DataFrame with that layout's schema."""
    empty_df = create_empty_df(spark, f"{BATCH_SCHEMA}, {layout.schema}")
    dfs = (
        _read_vehicle_type(
            spark,
            raw_root,
            vehicle_type,
            [batch_folder(raw_root, batch) for batch in batches],
            layout.columns,
        )
        for vehicle_type, batches in group_by_vehicle_type(
            list_batches(spark, raw_root)
        ).items()
    )
    return union_all([empty_df, *(df.select(empty_df.columns) for df in dfs)])


def compute_control_totals(trips_df: DataFrame) -> DataFrame:
    """Compute per-batch control totals for metered trips to detect mishandled schema drift.

    IDs compared as strings give the wrong maximum, and an unmatched column gives a count of zero.
    """
    return trips_df.groupBy(BATCH_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count("vendorid").alias("vendor_rows"),
        F.max("pulocationid").alias("max_pulocationid"),
        F.sum("passenger_count").alias("passengers"),
        F.count("congestion_surcharge").alias("surcharge_rows"),
    )


def read_rejected(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ``source_path`` and ``delivery`` of every rejected row."""
    return StoredTable(
        spark, lake.rejected, f"source_path string, {DELIVERY} string"
    ).read()


def find_misfiled_paths(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each ``source_path`` that cannot be loaded because it has no year and month.

    This covers rejected deliveries and raw-layer Parquet files outside any batch folder.
    """
    paths_df = (
        read_recorded_deliveries(spark, lake.raw)
        .filter(F.isnull("year"))
        .select("source_path")
    )
    if misfiled_paths := list_paths_outside_batches(spark, lake.raw):
        relative_path = F.substr(
            "path", F.lit(len(files.qualify_path(spark, lake.raw)) + 1)
        )
        misfiled_df = files.list_files(spark, misfiled_paths, "*.parquet")
        paths_df = paths_df.union(
            misfiled_df.select(F.concat(F.lit("raw"), relative_path))
        )
    return paths_df.distinct()
