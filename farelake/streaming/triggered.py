"""Trigger the monthly job from upload notifications, overwriting each batch with its latest file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA
from farelake.operators.joins import lookup_join
from farelake.operators.trips import with_batch_columns
from farelake.operators.uploads import with_first_upload
from farelake.plans.monthly import load_files
from farelake.quality.records import Run
from farelake.runtime.session import collect_bounded, run_concurrently
from farelake.runtime.workspace import checkpoint, materialize
from farelake.sources.batch_folders import collect_batches
from farelake.sources.lake import Lake
from farelake.sources.manifest import list_raw_files
from farelake.sources.stage import StageTable
from farelake.sources.tables import UPLOAD_SCHEMA, UPLOAD_TABLE
from farelake.streaming.runner import StreamJob, get_increment_run

_TRIGGER_LOG_SCHEMA = (
    f"{BATCH_SCHEMA}, sent_at timestamp_ntz, message_id bigint, source_path string"
)
_DEAD_LETTER_SCHEMA = f"{UPLOAD_SCHEMA}, reason string, increment bigint"


class UploadTrigger:
    """Loads the files in ``lake.raw`` that the job's upload notifications reference.

    Attributes:
        winners: Log of the messages that triggered a load.
        unusable: Dead-letter table of rejected messages, partitioned by micro-batch. The ``reason``
            is ``bad_event``, ``no_period`` or ``unknown_file``.
    """

    def __init__(self, job: StreamJob, lake: Lake) -> None:
        self._job = job
        self._lake = lake
        self._spark = job.spark
        self.winners = job.table("winners", _TRIGGER_LOG_SCHEMA)
        self.unusable = job.table("unusable", _DEAD_LETTER_SCHEMA, ["increment"])

    def update(self) -> DataFrame:
        """Process new messages and return the summary with each batch's latest ``source_path``.

        The latest message is chosen by ``sent_at``, with the highest ``message_id`` breaking ties.
        Superseded and redelivered messages do not trigger a load.
        """
        self._job.run(self._job.read(UPLOAD_TABLE, UPLOAD_SCHEMA), self._take_in)
        sources = _get_latest_per_batch(self.winners.read()).select(
            *BATCH_COLUMNS, "source_path"
        )
        return (
            StageTable.of(self._spark, self._lake)
            .read()
            .join(sources, BATCH_COLUMNS, "left")
        )

    def _take_in(self, events: DataFrame, micro_batch_id: int) -> None:
        path = F.concat("object_key", F.lit("/"), "object_file")
        uploads = with_first_upload(events.distinct()).select(
            *events.columns, path.alias("source_path")
        )
        messages = checkpoint(with_batch_columns(uploads, keep_misfiled=True))
        batches = collect_batches(messages.filter(F.col("year").isNotNull()))
        raw_files = materialize(list_raw_files(self._spark, self._lake.raw, batches))
        validated = _with_rejection_reason(messages, raw_files)
        rejected_df = validated.filter(F.col("reason").isNotNull()).withColumn(
            "increment", F.lit(micro_batch_id)
        )
        valid_df = validated.filter(F.col("reason").isNull()).select(
            self.winners.columns
        )
        run_concurrently(
            self._spark,
            [
                partial(self.unusable.replace_partitions, rejected_df),
                partial(
                    self._load_winners,
                    valid_df,
                    raw_files,
                    get_increment_run(self._spark, micro_batch_id),
                ),
            ],
        )

    def _load_winners(
        self, valid_df: DataFrame, raw_files: DataFrame, run: Run
    ) -> None:
        trigger_log = self.winners.read()
        new_triggers = checkpoint(
            _get_latest_per_batch(trigger_log.unionByName(valid_df)).subtract(
                trigger_log
            )
        )
        if entries := collect_bounded(
            raw_files.join(new_triggers, "source_path", "semi"), "batches"
        ):
            load_files(self._spark, entries, self._lake, run)
            # Log the triggers last, so a failed load runs again when the micro-batch is retried.
            self.winners.append(new_triggers)


def _with_rejection_reason(messages: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Validate messages against ``raw_files`` and add a rejection ``reason`` (null if valid)."""
    paths = raw_files.select("source_path").distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("source_path").isNull(), "bad_event")
        .when(F.col("year").isNull(), "no_period")
        .when(F.col("known").isNull(), "unknown_file")
    )
    joined = lookup_join(messages, paths, ["source_path"], "message_id", "left")
    return joined.withColumn("reason", reason).drop("known")


def _get_latest_per_batch(messages: DataFrame) -> DataFrame:
    latest = F.max(F.struct("sent_at", "message_id", "source_path")).alias("latest")
    return (
        messages.groupBy(BATCH_COLUMNS).agg(latest).select(*BATCH_COLUMNS, "latest.*")
    )
