"""Incrementally update the summary by watching the raw directories for new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.plans.monthly import load_batches, report_misfiled_paths
from farelake.quality.records import Run
from farelake.runtime import files
from farelake.sources.batch_folders import collect_batches, with_batch_and_entry
from farelake.sources.lake import Lake
from farelake.sources.raw import read_raw_trips
from farelake.sources.stage import StageTable
from farelake.streaming.runner import Pace, get_increment_run, start_stream

_BATCH_FOLDER_GLOB = "[!._]*/year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_raw_files(
    spark: SparkSession, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that reloads a monthly batch, of any vehicle type, when it gets a new file.

    The stream contains only file paths. The affected batches are read using each file's own schema
    and fully recomputed, because the duplicate check cannot run incrementally on a new file alone.
    """
    file_stream = spark.readStream.options(**pace.source_options).load(
        f"{files.escape_glob(lake.raw)}/{_BATCH_FOLDER_GLOB}",
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
    )

    def reload_batches(new_files: DataFrame, micro_batch_id: int) -> None:
        if batches := collect_batches(
            with_batch_and_entry(new_files, lake.raw).coalesce(1)
        ):
            trips = read_raw_trips(spark, lake.raw, batches)
            load_batches(trips, batches, lake, get_increment_run(spark, micro_batch_id))

    return start_stream(
        file_stream.select("path"), reload_batches, f"{lake.progress}/raw-files", pace
    )


def ingest_new_files(spark: SparkSession, lake: Lake, pace: Pace = Pace()) -> DataFrame:
    """Ingest the raw files added since the last run and return the stored summary."""
    query = watch_raw_files(spark, lake, pace)
    try:
        report_misfiled_paths(spark, lake, Run.start())
        query.awaitTermination()
    finally:
        query.stop()
    return StageTable.of(spark, lake).read()
