"""Storage locations for each layer of the trip data lake."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from farelake.layouts import ZONE_LOOKUP_KEY
from farelake.runtime.workspace import create_workspace


@dataclass(frozen=True)
class Lake:
    """The paths that the load jobs read and write. Each can be any URI that Spark can access.

    Attributes:
        raw: Trip files, partitioned as ``TYPE/year=YYYY/month=MM``.
        rejected: Delivered rows whose source path has no year and month.
        zones: The zone lookup, a CSV file or a folder of them.
        stage: The stored summary, partitioned as ``TYPE/year=YYYY/month=MM``.
        held: Quarantined summaries that failed the quality gate, partitioned like ``stage``.
        quality_reports: The latest validation results for each batch, as CSV.
        misfiled_report: Per-run CSV reports of source paths with no year and month.
        audit: The full history of validation results.
        progress: Checkpoint state for resumable and streaming jobs.
        live: The output of the streams that do not feed the summary.
        table: The catalog name of the stored summary.
    """

    raw: str
    rejected: str
    zones: str
    stage: str
    held: str
    quality_reports: str
    misfiled_report: str
    audit: str
    progress: str
    live: str
    table: str = "trip_summary"

    @classmethod
    def at(cls, root: str, **overrides: str) -> Lake:
        """Return the standard layout under ``root``, with optional per-attribute overrides."""
        root = str(root).rstrip("/")
        defaults = cls(
            raw=f"{root}/raw",
            rejected=f"{root}/rejected",
            zones=f"{root}/{ZONE_LOOKUP_KEY}",
            stage=f"{root}/stage",
            held=f"{root}/held",
            quality_reports=f"{root}/quality-reports",
            misfiled_report=f"{root}/misfiled-paths",
            audit=f"{root}/audit",
            progress=f"{root}/progress",
            live=f"{root}/live",
        )
        return replace(defaults, **overrides)

    @property
    def held_table(self) -> str:
        """The catalog name of the summaries that failed the quality gate."""
        return f"{self.table}_held"


@contextmanager
def scratch_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield an empty lake in the shared scratch folder, and drop its catalog tables on exit.

    Its files remain until the application exits. Checkpoint any DataFrame read by table name if
    it is needed after the tables are dropped.
    """
    lake = Lake.at(
        create_workspace(spark, "lake"), table=f"trip_summary_{uuid.uuid4().hex}"
    )
    try:
        yield lake
    finally:
        for table in (lake.table, lake.held_table):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
