"""Read input directories as file streams and run checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.layouts import TRIP_KEY, TripLayout
from farelake.operators.frames import union_tables
from farelake.operators.trips import normalize
from farelake.quality.records import Run
from farelake.runtime import files
from farelake.runtime.session import scoped_settings
from farelake.sources.stored import StoredTable

# A foreachBatch callback taking a micro-batch and its ID. The last one is retried after a failure.
IncrementHandler = Callable[[DataFrame, int], None]

# By default a file source silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"

# On a local disk, Spark's default checkpoint manager spawns several processes per committed file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the query runs
            indefinitely. By default it processes the available data and stops.
        max_files: Maximum number of files per table in each micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, int | str]:
        """File source options that apply the rate limit and accept files of any age."""
        rate_limit = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return {"maxFileAge": _MAX_FILE_AGE, **rate_limit}


@dataclass(frozen=True)
class TripFeed:
    """The trip tables and normalised columns that a job reads.

    Spark cannot prune columns across ``foreachBatch``, so jobs declare the columns they need.
    """

    layouts: Sequence[TripLayout]
    columns: Sequence[str]

    def delivered_columns(self, layout: TripLayout) -> list[str]:
        """Map the feed's normalised columns to their source names in ``layout``."""
        source_names = dict(zip(TRIP_KEY, layout.key))
        return [source_names.get(name, name) for name in self.columns]


def start_stream(
    stream: DataFrame,
    handler: IncrementHandler,
    checkpoint_dir: str,
    config: Pace,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes new rows, or an aggregate's updated rows, to ``handler``.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first run.
    """
    is_local = files.qualify_path(stream.sparkSession, checkpoint_dir).startswith(
        "file:"
    )
    settings = dict(_LOCAL_CHECKPOINT_SETTINGS) if is_local else {}
    # Even a small micro-batch may write to many daily partitions, so avoid coalescing to one task.
    settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(handler).trigger(**trigger)
    )
    with scoped_settings(stream.sparkSession, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


def get_increment_run(spark: SparkSession, batch_id: int) -> Run:
    """Return a validation run whose ID is stable across retries. Call only inside a handler."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return Run.start(run_id=f"stream-{query_id}-{batch_id}")


@dataclass(frozen=True)
class StreamJob:
    """The execution context of a streaming job.

    Attributes:
        spark: The Spark session to use.
        inbox: Input directory with one subdirectory per table, scanned recursively for Parquet files.
        home: Directory for the job's tables and checkpoint.
        pace: Trigger and rate-limit settings.
    """

    spark: SparkSession
    inbox: str
    home: str
    pace: Pace = Pace()

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read a table's input directory as a stream."""
        input_dir = f"{self.inbox}/{table_name}"
        files.make_folder(self.spark, input_dir)
        reader = self.spark.readStream.schema(schema).options(
            **self.pace.source_options
        )
        return reader.parquet(input_dir, recursiveFileLookup=True)

    def read_trips(self, feed: TripFeed) -> DataFrame:
        """Stream each feed table with its own schema, then normalise and union with ``table_name``."""
        streams = {
            layout.table: self.read(layout.table, layout.schema)
            for layout in feed.layouts
        }
        return union_tables(
            {
                table: normalize(stream).select(*feed.columns)
                for table, stream in streams.items()
            }
        )

    def table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return the stored table ``name`` in the job's directory."""
        return StoredTable(self.spark, f"{self.home}/{name}", schema, partition_by)

    def run(
        self,
        stream: DataFrame,
        handler: IncrementHandler,
        state_partitions: int | None = None,
    ) -> None:
        """Run the query, resuming from its checkpoint, and block until it terminates."""
        checkpoint_dir = f"{self.home}/progress"
        start_stream(
            stream, handler, checkpoint_dir, self.pace, state_partitions
        ).awaitTermination()
