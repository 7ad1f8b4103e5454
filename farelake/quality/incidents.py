"""Audit log analysis: status changes between runs and episodes of consecutive failures.

Both analyses accept the log that the load jobs append to, or an export with an ``entry_id``.
Malformed entries are ignored. Entries are deduplicated by batch, run and constraint, keeping the
one with the highest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.functions.clock import seconds_between
from farelake.operators.frames import all_not_null
from farelake.operators.joins import broadcast_if_small
from farelake.quality.checks import FAILURE, SUCCESS
from farelake.runtime.workspace import materialize

_CONSTRAINT_KEY = [*BATCH_COLUMNS, "constraint_name"]
# Timestamps in this fixed format sort chronologically as strings.
_RUN_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def _parse_run_time(run_column: str) -> Column:
    return F.substring(run_column, 1, len("YYYY-MM-DDTHH:MM:SS")).try_cast(
        "timestamp_ntz"
    )


def _filter_valid_entries(log_df: DataFrame) -> DataFrame:
    id_column = "entry_id" if "entry_id" in log_df.columns else "validation_id"
    has_valid_time = (
        F.col("run_timestamp").rlike(_RUN_TIME_PATTERN)
        & _parse_run_time("run_timestamp").isNotNull()
    )
    valid_df = log_df.filter(
        all_not_null(_CONSTRAINT_KEY)
        & F.col("status").isin(SUCCESS, FAILURE)
        & has_valid_time
    )
    renamed_df = valid_df.withColumnsRenamed(
        {id_column: "entry_id", "run_timestamp": "run"}
    )
    return renamed_df.select(*_CONSTRAINT_KEY, "run", "entry_id", "status", "message")


def diff_latest_runs(log_df: DataFrame) -> DataFrame:
    """Return the constraints whose status changed between each batch's last two runs.

    ``change_kind`` is ``broke``, ``recovered``, ``added`` or ``removed``, and ``message`` comes
    from the latest run. The two runs are identified first, so only their entries are shuffled.
    """
    entries_df = _filter_valid_entries(log_df)
    run = F.col("run")
    latest_status = F.col("latest_status")
    previous_status = F.col("previous_status")
    recency_window = Window.partitionBy(BATCH_COLUMNS).orderBy(run.desc())
    last_two_runs_df = (
        entries_df.select(*BATCH_COLUMNS, "run")
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= 2)
        .groupBy(BATCH_COLUMNS)
        .agg(F.min(run).alias("previous_run"), F.max(run).alias("latest_run"))
        .filter(F.col("previous_run") < F.col("latest_run"))
    )

    def get_run_value(run_column: str, field: str) -> Column:
        return F.max_by(field, F.when(run == F.col(run_column), F.col("entry_id")))

    change_kind = (
        F.when(previous_status.isNull(), "added")
        .when(latest_status.isNull(), "removed")
        .when(latest_status == FAILURE, "broke")
        .otherwise("recovered")
    )
    group_key = [*_CONSTRAINT_KEY, "previous_run", "latest_run"]
    return (
        entries_df.join(
            broadcast_if_small(materialize(last_two_runs_df)), BATCH_COLUMNS
        )
        .filter(run >= F.col("previous_run"))
        .groupBy(group_key)
        .agg(
            get_run_value("previous_run", "status").alias("previous_status"),
            get_run_value("latest_run", "status").alias("latest_status"),
            get_run_value("latest_run", "message").alias("message"),
        )
        .filter(~previous_status.eqNullSafe(latest_status))
        .select(
            *group_key,
            previous_status,
            latest_status,
            change_kind.alias("change_kind"),
            "message",
        )
    )


def failure_episodes(log_df: DataFrame) -> DataFrame:
    """Return one row per episode of consecutive failures for each batch and constraint.

    ``recovered_run`` and ``seconds_to_recover`` are null while the episode is open. Failures are
    grouped by their next successful run. That run is looked up within the same day, then among the
    first successes of later days, so no task sorts the full history of a batch with many runs.
    """
    results_df = (
        _filter_valid_entries(log_df)
        .groupBy(
            *_CONSTRAINT_KEY,
            F.substring("run", 1, len("YYYY-MM-DD")).alias("day"),
            "run",
        )
        .agg(F.max_by(F.col("status") == FAILURE, "entry_id").alias("failed"))
        .withColumn("success", F.when(~F.col("failed"), F.col("run")))
    )
    intraday_window = Window.partitionBy(*_CONSTRAINT_KEY, "day").orderBy(F.desc("run"))
    daily_episodes_df = materialize(
        results_df.withColumn("success", F.min("success").over(intraday_window))
        .withColumn("failure", F.when(F.col("failed"), F.col("run")))
        .groupBy(*_CONSTRAINT_KEY, "day", "success")
        .agg(
            F.min("failure").alias("first"),
            F.max("failure").alias("last"),
            F.count("failure").alias("failures"),
        )
    )
    day_desc_window = Window.partitionBy(_CONSTRAINT_KEY).orderBy(F.desc("day"))
    next_success = F.min("earliest").over(
        day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_successes_df = daily_episodes_df.groupBy(*_CONSTRAINT_KEY, "day").agg(
        F.min("success").alias("earliest")
    )
    seconds_to_recover = seconds_between(
        _parse_run_time("first_failed_run"), _parse_run_time("recovered_run")
    )
    return (
        daily_episodes_df.filter(F.col("failures") > 0)
        .join(
            first_successes_df.withColumn("later", next_success),
            [*_CONSTRAINT_KEY, "day"],
        )
        .groupBy(
            *_CONSTRAINT_KEY, F.coalesce("success", "later").alias("recovered_run")
        )
        .agg(
            F.min("first").alias("first_failed_run"),
            F.max("last").alias("last_failed_run"),
            F.sum("failures").alias("failed_runs"),
        )
        .select(
            *_CONSTRAINT_KEY,
            "first_failed_run",
            "last_failed_run",
            "failed_runs",
            "recovered_run",
        )
        .withColumn("seconds_to_recover", seconds_to_recover)
    )
