"""List the files in the raw layer without reading trip data.

A file enters the raw layer in one of two ways: it is placed as is in its batch folder, or its
rows are landed there in a ``delivery=NAME`` partition and recorded in the manifest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch, in_batches
from farelake.operators.trips import with_batch_columns
from farelake.runtime import files
from farelake.sources.batch_folders import (
    batch_folder,
    list_batches,
    with_batch_and_entry,
)
from farelake.sources.stored import StoredTable

DELIVERY = "delivery"
_SCHEMA = (
    "delivery string, table_name string, source_path string, row_count bigint, checksum bigint, "
    "version bigint"
)


def landing_folder(raw_root: str) -> str:
    """Return the landing job's internal folder. Readers skip it due to its leading underscore."""
    return f"{raw_root}/_landing"


def get_manifest_table(spark: SparkSession, raw_root: str) -> StoredTable:
    """Return the manifest, with one row per ``version`` of each landed or rejected delivery."""
    return StoredTable(spark, f"{landing_folder(raw_root)}/manifest", _SCHEMA)


def read_recorded_deliveries(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read each ``delivery`` with its ``table_name``, ``source_path`` and batch columns.

    The batch is null for rejected deliveries.
    """
    manifest_df = (
        get_manifest_table(spark, raw_root)
        .read()
        .select(DELIVERY, "table_name", "source_path")
    )
    return with_batch_columns(manifest_df.distinct(), keep_misfiled=True)


def list_raw_files(
    spark: SparkSession, raw_root: str, batches: Iterable[Batch]
) -> DataFrame:
    """List the files of ``batches`` with their batch, ``source_path`` and batch folder ``entry``.

    ``table_name`` is null for a file that was not landed from a table.
    """
    existing_batches = sorted(set(batches).intersection(list_batches(spark, raw_root)))
    entry = F.concat(F.lit(f"{DELIVERY}="), DELIVERY).alias("entry")
    landed_df = read_recorded_deliveries(spark, raw_root).filter(
        in_batches(existing_batches)
    )
    landed_df = landed_df.select(*BATCH_COLUMNS, entry, "source_path", "table_name")
    if not existing_batches:
        return landed_df
    files_df = files.list_files(
        spark, (batch_folder(raw_root, batch) for batch in existing_batches)
    )
    file_path = F.format_string("raw/%s/year=%s/month=%s/%s", *BATCH_COLUMNS, "entry")
    untracked_df = with_batch_and_entry(files_df, raw_root).filter(
        ~F.col("entry").startswith(f"{DELIVERY}=")
    )
    return landed_df.union(
        untracked_df.select(*BATCH_COLUMNS, "entry", file_path, F.lit(None))
    )
