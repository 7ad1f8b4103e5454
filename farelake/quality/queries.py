"""Entry points that run data quality checks and monitors on a directory of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.layouts import ALL_LAYOUTS, MEASURES, METERED, YELLOW, TripLayout
from farelake.operators.frames import union_tables
from farelake.operators.trips import (
    count_rows_per_file,
    distinct_batches,
    enrich,
    with_batch_columns,
)
from farelake.plans.landing import land_deliveries
from farelake.quality import deliveries, filing, incidents, monitors, records
from farelake.quality.checks import status, verify
from farelake.quality.history import MetricHistory
from farelake.quality.metrics import compute_key_statistics
from farelake.quality.rules import verify_rules
from farelake.quality.suggestions import suggest_rules, evaluate_suggestions
from farelake.quality.suites import (
    batch_verdicts,
    build_review_checks,
    validate_batches,
)
from farelake.runtime.workspace import create_workspace
from farelake.sources import tables
from farelake.sources.lake import scratch_lake


def _read_trips_and_batches(
    spark: SparkSession, data_dir: str, layouts: tuple[TripLayout, ...] = ALL_LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    trips = tables.read_trips(spark, data_dir, layouts)
    return enrich(
        with_batch_columns(trips), tables.read_zones(spark, data_dir)
    ), distinct_batches(trips)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch against the seven trip constraints and write one CSV report per batch."""
    path = f"{create_workspace(spark, 'quality')}/reports"
    records.write_quality_report(
        validate_batches(*_read_trips_and_batches(spark, data_dir)), path
    )
    return records.read_quality_report(spark, path)


def trip_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's overall status (Success, Warning or Error) for a scheduler to act on."""
    return batch_verdicts(validate_batches(*_read_trips_and_batches(spark, data_dir)))


def quality_audit_log(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, ...] = (
        datetime(2024, 5, 1, 6),
        datetime(2024, 5, 2, 6),
    ),
) -> DataFrame:
    """Audit the metered batches at each run time, retry the last run, and return the audit log."""
    path = f"{create_workspace(spark, 'quality')}/audit"
    for run_time in (*run_times, run_times[-1]):
        records.audit_batches(
            *_read_trips_and_batches(spark, data_dir, METERED), path, run_time
        )
    return records.read_audit_log(spark, path).drop("run_id")


def quality_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constraints whose status changed between each batch's last two audited runs."""
    return incidents.diff_latest_runs(
        tables.read_table(spark, data_dir, "audit_history")
    )


def quality_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the audit log's constraint failures into incidents with a start time and duration."""
    return incidents.failure_episodes(
        tables.read_table(spark, data_dir, "audit_history")
    )


def review_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one constraint of each type, at both severity levels, on all yellow trips."""
    flag_col = "store_and_fwd_flag"
    checks = build_review_checks(
        "trip_distance", "passenger_count", flag_col, deliveries.METER_CODES[flag_col]
    )
    return verify(tables.read_trips(spark, data_dir, [YELLOW]), checks).select(
        "check_name",
        "check_level",
        "constraint_name",
        "metric",
        "constraint_status",
        "check_status",
        "suite_status",
    )


def verify_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in ``quality_rules`` against the trip tables and the zone lookup."""
    table_names = ["quality_rules", *tables.TRIP_TABLES, tables.ZONE_TABLE]
    targets = tables.read_tables(spark, data_dir, table_names)
    return verify_rules(targets.pop("quality_rules"), targets)


def suggest_quality_rules(
    spark: SparkSession, data_dir: str, test_from: str = "2024"
) -> DataFrame:
    """Infer rules from metered batches before the year ``test_from`` and test them on the rest."""
    metered_tables = tables.read_tables(
        spark, data_dir, [layout.table for layout in METERED]
    )
    is_training = F.col("year") < test_from

    def filter_tables(condition: Column) -> dict[str, DataFrame]:
        return {
            name: with_batch_columns(df)
            .filter(condition)
            .drop("source_path", *BATCH_COLUMNS)
            for name, df in metered_tables.items()
        }

    return evaluate_suggestions(
        suggest_rules(filter_tables(is_training)), filter_tables(~is_training)
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every source file."""
    source_tables = tables.read_tables(spark, data_dir, tables.TRIP_TABLES)
    return union_tables(
        {
            name: deliveries.completeness(df, ["source_path"])
            for name, df in source_tables.items()
        }
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each metered batch's categorical columns and report the most frequent invalid value."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    return deliveries.allowed_values(trips, deliveries.METER_CODES, BATCH_COLUMNS)


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that trip keys, message IDs and zone IDs are each unique across their whole table."""
    source_tables = tables.read_deliveries(spark, data_dir)
    targets = {
        **{
            layout.table: (source_tables[layout.table], layout.key)
            for layout in ALL_LAYOUTS
        },
        tables.UPLOAD_TABLE: (
            tables.read_upload_events(spark, data_dir),
            ["message_id"],
        ),
        tables.ZONE_TABLE: (tables.read_zones(spark, data_dir), ["locationid"]),
    }
    statistics = union_tables(
        {name: compute_key_statistics(*target) for name, target in targets.items()}
    )
    return statistics.withColumn("status", status(F.col("uniqueness") == 1))


def check_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly batches that are missing or appear truncated."""
    return deliveries.batch_sizes(
        count_rows_per_file(tables.read_trips(spark, data_dir))
    )


def check_non_negative_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and negative value count of each summary measure per metered batch."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    return deliveries.check_non_negative_minimums(trips, MEASURES, BATCH_COLUMNS)


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendors and months whose fare totals do not match the sum of their charges."""
    return deliveries.fare_mismatches(
        tables.read_batched_trips(spark, data_dir, METERED)
    )


def check_file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with a missing or incorrect month partition and report the expected one."""
    return filing.file_periods(tables.read_trips(spark, data_dir))


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days from each batch's month end to the arrival of its last file."""
    events = tables.read_upload_events(spark, data_dir)
    return filing.delivery_delays(events, tables.read_trips(spark, data_dir))


def resent_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows duplicated across files to the file in which they first appeared."""
    source_tables = tables.read_deliveries(spark, data_dir)
    return union_tables(
        {name: filing.resent_rows(df) for name, df in source_tables.items()}
    )


def cumulative_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metric history for earlier months, then add the latest month incrementally."""
    with scratch_lake(spark) as lake:
        batches = land_deliveries(
            spark, tables.read_deliveries(spark, data_dir, METERED), lake
        )
        latest_month = max(
            ((batch.year, batch.month) for batch in batches), default=None
        )
        latest_batches = [
            batch for batch in batches if (batch.year, batch.month) == latest_month
        ]
        history = MetricHistory(spark, f"{lake.live}/quality-history")
        history.add_raw_batches(lake.raw, set(batches).difference(latest_batches))
        history.add_raw_batches(lake.raw, latest_batches)
        return history.read()


def quality_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous volume or completeness relative to the preceding four weeks."""
    return monitors.daily_alerts(tables.read_batched_trips(spark, data_dir, METERED))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in trip distances and amounts."""
    trips = tables.read_trips(spark, data_dir, METERED)
    columns = ["trip_distance", "fare_amount", "total_amount"]
    return monitors.distribution_drift(
        with_batch_columns(trips), distinct_batches(trips), columns
    )


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of over six hours in a vendor's trips, which may indicate data loss."""
    return monitors.reporting_gaps(tables.read_batched_trips(spark, data_dir, METERED))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose duration is an outlier for their pickup and dropoff zone pair."""
    return monitors.duration_outliers(tables.read_trips(spark, data_dir))
