"""Build a stage table directly from source tables, for reporting without an existing lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.layouts import METERED
from farelake.operators.summary import summarise
from farelake.operators.trips import enrich
from farelake.runtime.workspace import checkpoint
from farelake.sources import tables
from farelake.sources.lake import Lake, scratch_lake
from farelake.sources.stage import StageTable


def write_summary(spark: SparkSession, data_dir: str, lake: Lake) -> StageTable:
    """Write the metered trip summary to the lake's stage table.

    Produces the same rows as the monthly job, without the cost of landing and validating the trips.
    """
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    stage = StageTable.of(spark, lake)
    stage.replace(summarise(enrich(trips, tables.read_zones(spark, data_dir))))
    return stage


def materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`write_summary` in a scratch lake and return the rows, read back by table name."""
    with scratch_lake(spark) as lake:
        return checkpoint(write_summary(spark, data_dir, lake).read())
