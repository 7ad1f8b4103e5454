"""Maintain a ledger of uploaded objects, tolerating duplicate and out-of-order notifications."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import day_label
from farelake.operators.frames import union_all
from farelake.operators.uploads import explode_upload_records, parse_payloads
from farelake.runtime.session import run_concurrently
from farelake.runtime.workspace import checkpoint
from farelake.sources.stored import StoredTable
from farelake.sources.tables import UPLOAD_SCHEMA, UPLOAD_TABLE
from farelake.streaming.runner import StreamJob

# Number of micro-batches between compactions. Do not change this for an existing ledger.
INCREMENTS_PER_COMPACTION = 64

_OBJECT_KEY = ["bucket_name", "object_path"]
_PROCESSED_SCHEMA = "message_id bigint, increment bigint, sent_day string"
_LEDGER_SCHEMA = (
    "bucket_name string, object_path string, messages bigint, first_sent_at timestamp_ntz, "
    "latest struct<sent_at: timestamp_ntz, message_id: bigint, position: int, size_bytes: bigint>"
)


def _build_ledger_entries(parsed_events: DataFrame) -> DataFrame:
    """Build one ledger row per message and referenced object."""
    latest = F.max(F.struct("sent_at", "message_id", "position", "size_bytes"))
    return (
        explode_upload_records(parsed_events)
        .filter(F.col("bucket_name").isNotNull())
        .groupBy(*_OBJECT_KEY, "message_id")
        .agg(F.min("sent_at").alias("first_sent_at"), latest.alias("latest"))
        .withColumn("messages", F.lit(1))
        .drop("message_id")
    )


def _merge_ledger_entries(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(
            df.select(*_OBJECT_KEY, "messages", "first_sent_at", "latest") for df in dfs
        )
        .groupBy(_OBJECT_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("latest").alias("latest"),
        )
    )


class Ledger:
    """A merge-on-read ledger: a compacted base table plus the upserts since the last compaction.

    Upserts rotate through a fixed set of partitions, so old files and rows do not accumulate.
    """

    def __init__(self, job: StreamJob) -> None:
        schema = f"{_LEDGER_SCHEMA}, increment bigint"
        self._compacted = job.table("ledger", schema)
        self._upserts = job.table("ledger-upserts", f"{schema}, turn int", ["turn"])

    def upsert(self, entries: DataFrame, number: int) -> None:
        """Upsert the entries of micro-batch ``number``. Retrying the latest one is idempotent."""
        slot = number % INCREMENTS_PER_COMPACTION
        batch_id_col = F.lit(number).cast("bigint")
        metadata_cols = {"increment": batch_id_col, "turn": F.lit(slot)}
        self._upserts.replace_partitions(
            _merge_ledger_entries(entries).withColumns(metadata_cols)
        )
        if slot == INCREMENTS_PER_COMPACTION - 1:
            uncompacted = self._upserts.read().filter(
                F.col("increment") >= number - slot
            )
            self._compacted.merge(
                uncompacted,
                lambda *dfs: _merge_ledger_entries(*dfs).withColumns(metadata_cols),
                number,
            )

    def read(self) -> DataFrame:
        """Return the current ledger, with one row per object."""
        compacted = self._compacted.read()
        (last_compacted_id,) = compacted.select("increment").first() or (-1,)
        return _merge_ledger_entries(
            compacted,
            self._upserts.read().filter(F.col("increment") > last_compacted_id),
        )


def get_malformed_messages_table(job: StreamJob) -> StoredTable:
    """Return the dead-letter table of distinct messages whose payload is not valid JSON."""
    return job.table("unreadable", UPLOAD_SCHEMA)


def update_upload_ledger(job: StreamJob) -> DataFrame:
    """Update the ledger and return each object's message count, first and last send time, and size.

    Processed message IDs are stored in a table partitioned by send date, so redeliveries are
    deduplicated no matter how late they arrive.
    """
    ledger = Ledger(job)
    message_key = ["message_id", "sent_day"]
    processed_table = job.table("handled", _PROCESSED_SCHEMA, ["sent_day"])

    def process_micro_batch(events: DataFrame, number: int) -> None:
        dated_events = events.withColumn("sent_day", day_label(F.col("sent_at")))
        # Check only earlier micro-batches, so a retry finds the same new messages as the failed run.
        processed = processed_table.resembling(dated_events, message_key).filter(
            F.col("increment") < number
        )
        new_events = checkpoint(
            parse_payloads(
                dated_events.distinct().join(processed, message_key, "left_anti")
            )
        )
        run_concurrently(
            job.spark,
            [
                partial(ledger.upsert, _build_ledger_entries(new_events), number),
                partial(
                    get_malformed_messages_table(job).append_distinct,
                    new_events.filter(~F.col("is_json")),
                ),
                partial(
                    processed_table.append,
                    new_events.selectExpr(*message_key, f"{number}L AS increment"),
                ),
            ],
        )

    job.run(job.read(UPLOAD_TABLE, UPLOAD_SCHEMA), process_micro_batch)
    return ledger.read().select(
        *_OBJECT_KEY,
        "messages",
        "first_sent_at",
        F.col("latest.sent_at").alias("last_sent_at"),
        "latest.size_bytes",
    )
