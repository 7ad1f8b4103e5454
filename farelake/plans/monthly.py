"""Monthly ETL job: read, filter, enrich, validate, summarise, write and register."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch
from farelake.operators.frames import create_string_df
from farelake.operators.summary import summarise
from farelake.operators.trips import enrich, is_valid_trip, with_duration
from farelake.operators.zones import with_boroughs
from farelake.quality.checks import SUCCESS
from farelake.quality.records import Run, append_audit_log, write_quality_report
from farelake.quality.suites import batch_verdicts, validate_batches
from farelake.runtime import files
from farelake.runtime.session import collect_bounded, run_concurrently
from farelake.runtime.workspace import checkpoint
from farelake.sources.batch_folders import batch_folder, list_batches
from farelake.sources.lake import Lake
from farelake.sources.manifest import list_raw_files
from farelake.sources.raw import find_misfiled_paths, read_raw_paths, read_raw_trips
from farelake.sources.stage import StageTable
from farelake.sources.zones import CSV_DIALECT, read_zone_csv

log = logging.getLogger(__name__)

TRIP_STEPS = ["raw", "filtered", "with_duration", "joined", "aggregated"]


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the row count after each step and the validation status of each batch."""

    row_counts: dict[str, int]
    statuses: dict[Batch, str]


def run_monthly_etl(
    spark: SparkSession,
    lake: Lake,
    batches: Sequence[Batch] | None = None,
    run: Run | None = None,
) -> LoadResult:
    """Load batches from the raw folder ``lake.raw``, using the lookup at ``lake.zones``.

    Each batch is recomputed from all its files; a batch with no files is deleted from the summary.
    File schemas may differ in numeric types, column name casing and the columns present.

    Args:
        spark: The Spark session.
        lake: The data lake to read from and write to.
        batches: The batches to load. Defaults to all batches with a raw folder.
        run: The run ID and timestamp for audit records. Defaults to a new run starting now.
    """
    if not files.exists(spark, lake.raw):
        raise FileNotFoundError(f"there is no raw folder at {lake.raw}")
    run = run or Run.start()
    batches = list_batches(spark, lake.raw) if batches is None else batches
    trips = read_raw_trips(spark, lake.raw, batches)
    result, _ = run_concurrently(
        spark,
        [
            partial(load_batches, trips, batches, lake, run),
            partial(report_misfiled_paths, spark, lake, run),
        ],
    )
    return result


def rerun_month(
    spark: SparkSession, lake: Lake, vehicle_type: str, year: str, month: str
) -> LoadResult:
    """Reload one batch after a corrected delivery; no other batch's files are touched."""
    return run_monthly_etl(spark, lake, [Batch.parse(f"{vehicle_type}/{year}/{month}")])


def run_file_etl(
    spark: SparkSession,
    lake: Lake,
    folder: str,
    file_name: str,
    run: Run | None = None,
    table_name: str | None = None,
) -> LoadResult:
    """Overwrite a batch's summary from a single file, without reading any other trip file.

    Args:
        spark: The Spark session.
        lake: The storage root and the lookup path, as in ``Lake.at(root, zones=path)``.
        folder: The file's folder relative to the root, such as ``raw/TYPE/year=2024/month=01``.
        file_name: The name of the file to load.
        run: The run ID and timestamp for audit records. Defaults to a new run starting now.
        table_name: The source table to load if several have a file at this path. Defaults to all.

    Raises:
        ValueError: No period can be parsed from the path. Nothing is written.
        FileNotFoundError: The file is not in the raw layer. Nothing is written.
    """
    path = f"{folder}/{file_name}"
    matching_files = list_raw_files(spark, lake.raw, [Batch.of_path(path)]).filter(
        F.col("source_path") == path
    )
    if table_name:
        matching_files = matching_files.filter(F.col("table_name") == table_name)
    entries = collect_bounded(matching_files, "files under one path")
    if not entries:
        raise FileNotFoundError(f"{lake.raw} has no file {path}")
    return load_files(spark, entries, lake, run or Run.start())


def load_files(
    spark: SparkSession, entries: Sequence[Row], lake: Lake, run: Run
) -> LoadResult:
    """Overwrite the affected batches' summaries using only these :func:`list_raw_files` entries."""
    batches = [Batch.of(row) for row in entries]
    paths = [f"{batch_folder(lake.raw, Batch.of(row))}/{row.entry}" for row in entries]
    trips = read_raw_paths(spark, lake.raw, zip(batches, paths))
    return load_batches(trips, sorted(set(batches)), lake, run)


def load_batches(
    trips: DataFrame, batches: Sequence[Batch], lake: Lake, run: Run
) -> LoadResult:
    """Overwrite the summary for ``batches`` from ``trips``, and record the validation results.

    Validation is advisory and never blocks the load, so it runs concurrently with the write. Each
    scans only the columns it needs, which is cheaper than caching the enriched trips for both.
    """
    spark = trips.sparkSession
    zones = read_zone_csv(spark, lake.zones)

    def validate() -> dict[Batch, str]:
        expected_batches = create_string_df(spark, BATCH_COLUMNS, batches)
        return record_validation(
            validate_batches(enrich(trips, zones), expected_batches), lake, run
        )

    write = partial(_write_summary, trips, zones, batches, StageTable.of(spark, lake))
    statuses, trip_counts, zone_count = run_concurrently(
        spark, [validate, write, zones.count]
    )
    row_counts = {"zones": zone_count, **trip_counts}
    for step, row_count in row_counts.items():
        log.info("run %s, step %s: %d rows", run.id, step, row_count)
    return LoadResult(row_counts, statuses)


def _write_summary(
    trips: DataFrame, zones: DataFrame, batches: Sequence[Batch], stage: StageTable
) -> dict[str, int]:
    """Write the summary and return the row count after each step, observed in the same scan."""
    observations = {step: Observation() for step in TRIP_STEPS}

    def observe_count(step: str, df: DataFrame) -> DataFrame:
        return df.observe(observations[step], F.count("*").alias("rows"))

    valid_trips = observe_count(
        "filtered", observe_count("raw", trips).filter(is_valid_trip())
    )
    enriched = observe_count(
        "joined",
        with_boroughs(
            observe_count("with_duration", with_duration(valid_trips)), zones
        ),
    )
    if stage.replace(observe_count("aggregated", summarise(enriched)), batches):
        return {
            step: observation.get["rows"] for step, observation in observations.items()
        }
    # Spark discards the observations of a plan that turns out to be empty.
    return {**dict.fromkeys(observations, 0), "raw": trips.count()}


def record_validation(validation: DataFrame, lake: Lake, run: Run) -> dict[Batch, str]:
    """Write computed validation results to the reports, audit table and log; return statuses."""
    status_rows, *_ = run_concurrently(
        validation.sparkSession,
        [
            partial(collect_bounded, batch_verdicts(validation), "batches"),
            partial(write_quality_report, validation, lake.quality_reports),
            partial(append_audit_log, validation, lake.audit, run),
        ],
    )
    statuses = {Batch.of(row): row.status for row in sorted(status_rows)}
    for batch, status in statuses.items():
        level = logging.INFO if status == SUCCESS else logging.WARNING
        log.log(level, "run %s, validation of %s: %s", run.id, batch, status)
    return statuses


def report_misfiled_paths(spark: SparkSession, lake: Lake, run: Run) -> int:
    """Write any paths with no parseable period to this run's CSV report, and return their count."""
    paths = checkpoint(find_misfiled_paths(spark, lake))
    if path_count := paths.count():
        folder = run.folder(lake.misfiled_report)
        paths.write.options(**CSV_DIALECT).csv(folder, mode="ignore")
        log.warning(
            "%d paths name no period and are not loaded; see %s", path_count, folder
        )
    return path_count
