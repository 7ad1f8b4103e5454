"""Resumable backfill of all batches in the raw layer."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA, Batch
from farelake.operators.frames import create_string_df
from farelake.plans.monthly import load_batches
from farelake.quality.records import Run
from farelake.runtime import files
from farelake.sources.batch_folders import collect_batches, list_batches
from farelake.sources.lake import Lake
from farelake.sources.raw import read_raw_trips
from farelake.sources.stored import StoredTable

log = logging.getLogger(__name__)

BATCHES_PER_STEP = 48


def backfill(
    spark: SparkSession,
    lake: Lake,
    name: str = "default",
    batches_per_step: int = BATCHES_PER_STEP,
    stop_after: int | None = None,
) -> list[Batch]:
    """Load the raw batches still pending for the backfill ``name``, and return those loaded.

    Each step loads multiple batches and marks them complete only once they are written and
    registered. An interrupted step is therefore rerun in full, without duplicating audit records.

    Args:
        spark: The Spark session.
        lake: The data lake to read from and write to.
        name: Identifies the backfill across restarts. A new name starts from scratch.
        batches_per_step: Larger steps improve cluster utilisation; smaller steps reduce the work
            lost on failure.
        stop_after: Maximum number of batches to load; the rest are left for a later run.
    """
    progress_table = StoredTable(
        spark,
        f"{lake.progress}/backfill/{files.encode_folder_name(name)}",
        BATCH_SCHEMA,
    )
    completed = set(collect_batches(progress_table.read()))
    pending = [
        batch for batch in list_batches(spark, lake.raw) if batch not in completed
    ]
    log.info(
        "backfill %s: %d batches finished, %d waiting",
        name,
        len(completed),
        len(pending),
    )

    batches_to_load = pending[:stop_after]
    run = Run.start(run_id=f"backfill-{name}")
    for start in range(0, len(batches_to_load), batches_per_step):
        step_batches = batches_to_load[start : start + batches_per_step]
        load_batches(
            read_raw_trips(spark, lake.raw, step_batches), step_batches, lake, run
        )
        progress_table.append(create_string_df(spark, BATCH_COLUMNS, step_batches))
    return batches_to_load
