"""Cleaning jobs that quarantine invalid rows instead of silently dropping them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.layouts import TripLayout
from farelake.operators.duplicates import deduplicate_by_key
from farelake.operators.frames import all_not_null
from farelake.operators.trips import drop_reason, with_batch_columns
from farelake.runtime.session import run_concurrently
from farelake.runtime.workspace import write_and_read


def quarantine(rows: DataFrame, layout: TripLayout, folder: str) -> DataFrame:
    """Quarantine the rows that the monthly job drops, with their source columns and a ``reason``.

    The rows are written to the new folder ``folder/TABLE``, then read back and returned.
    """
    rejected_rows = (
        with_batch_columns(rows, keep_misfiled=True)
        .withColumn("reason", drop_reason(layout.pickup, layout.dropoff))
        .filter(F.col("reason").isNotNull())
        .drop(*BATCH_COLUMNS)
    )
    return write_and_read(rejected_rows, f"{folder}/{layout.table}")


def deduplicate(rows: DataFrame, layout: TripLayout, folder: str) -> DataFrame:
    """Write one full row per trip key to the new folder ``folder/TABLE``, and return those rows.

    Rows with a null key column cannot be deduplicated and go to ``folder/TABLE_incomplete``.
    """
    path = f"{folder}/{layout.table}"
    null_key_rows = rows.filter(~all_not_null(layout.key))
    deduplicated, _ = run_concurrently(
        rows.sparkSession,
        [
            partial(write_and_read, deduplicate_by_key(rows, layout.key), path),
            partial(null_key_rows.write.parquet, f"{path}_incomplete"),
        ],
    )
    return deduplicated
