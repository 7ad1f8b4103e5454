"""Storage for validation results: a CSV report per batch and an append-only audit log."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA
from farelake.layouts import to_schema_ddl
from farelake.quality.suites import validate_batches
from farelake.runtime import files
from farelake.sources.stored import StoredTable
from farelake.sources.zones import CSV_DIALECT

REPORT_COLUMNS = {
    **dict.fromkeys(BATCH_COLUMNS, "string"),
    "check_name": "string",
    "check_level": "string",
    "check_status": "string",
    "constraint_name": "string",
    "metric": "double",
    "constraint_status": "string",
    "constraint_message": "string",
}
AUDIT_SCHEMA = (
    f"validation_id string, run_timestamp string, {BATCH_SCHEMA}, "
    "check_name string, constraint_name string, status string, message string"
)

# Run timestamps are stored as UTC strings with second precision.
RUN_TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


@dataclass(frozen=True)
class Run:
    """A validation run. Retries share the same ``id``, so their results are logged only once."""

    id: str
    timestamp: str

    @classmethod
    def start(cls, run_time: datetime | None = None, run_id: str | None = None) -> Run:
        """Create a run at ``run_time`` (default: now). Naive datetimes are treated as UTC.

        ``run_id`` defaults to the timestamp if ``run_time`` is given, otherwise to a random UUID.
        """
        started_at = run_time or datetime.now(timezone.utc)
        if started_at.tzinfo:
            started_at = started_at.astimezone(timezone.utc)
        timestamp = started_at.strftime(RUN_TIME_FORMAT)
        return cls(run_id or (timestamp if run_time else uuid.uuid4().hex), timestamp)

    def folder(self, path: str) -> str:
        """Return this run's partition directory in the table at ``path``."""
        return f"{path}/run_id={files.encode_folder_name(self.id)}"


def write_quality_report(validation: DataFrame, path: str) -> None:
    """Write one CSV file per batch, overwriting only those batches' partitions."""
    (
        validation.select(*REPORT_COLUMNS)
        .repartition(*BATCH_COLUMNS)
        .write.options(**CSV_DIALECT, partitionOverwriteMode="dynamic")
        .partitionBy(*BATCH_COLUMNS)
        .csv(path, mode="overwrite")
    )


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest report for every batch."""
    report = (
        spark.read.schema(to_schema_ddl(REPORT_COLUMNS))
        .options(**CSV_DIALECT)
        .csv(path)
    )
    return report.select(*REPORT_COLUMNS).fillna("")


def append_audit_log(validation: DataFrame, path: str, run: Run) -> None:
    """Append the results that this run has not logged yet, each with a new ``validation_id``.

    Every run has its own partition, so a retry reads only that partition and concurrent runs
    cannot conflict.
    """
    entries = validation.select(
        F.expr("uuid()").alias("validation_id"),
        F.lit(run.timestamp).alias("run_timestamp"),
        *BATCH_COLUMNS,
        "check_name",
        "constraint_name",
        F.col("constraint_status").alias("status"),
        F.col("constraint_message").alias("message"),
    )
    audit_log = StoredTable(validation.sparkSession, run.folder(path), AUDIT_SCHEMA)
    audit_log.append_unseen(entries, [*BATCH_COLUMNS, "check_name", "constraint_name"])


def audit_batches(
    enriched: DataFrame, batches: DataFrame, path: str, run_time: datetime | None = None
) -> None:
    """Validate the batches and log the results under ``run_time`` (default: now).

    Passing the time of an earlier run retries it idempotently, appending only the missing results.
    """
    append_audit_log(validate_batches(enriched, batches), path, Run.start(run_time))


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the full audit log, including the ``run_id`` partition column."""
    return StoredTable(spark, path, f"{AUDIT_SCHEMA}, run_id string", ["run_id"]).read()
