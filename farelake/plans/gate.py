"""Quality-gated load that publishes a batch only if it meets the data quality threshold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch, in_batches
from farelake.operators.frames import create_string_df
from farelake.operators.summary import summarise
from farelake.operators.trips import enrich
from farelake.plans.monthly import record_validation
from farelake.quality.records import Run
from farelake.quality.suites import validate_batches
from farelake.runtime.session import run_concurrently
from farelake.runtime.workspace import checkpoint
from farelake.sources.batch_folders import collect_batches, list_batches
from farelake.sources.lake import Lake
from farelake.sources.raw import read_raw_trips
from farelake.sources.stage import StageTable
from farelake.sources.zones import read_zone_csv

MIN_METRIC = 0.9


def publish_if_valid(
    enriched: DataFrame,
    batches: DataFrame,
    lake: Lake,
    min_metric: float = MIN_METRIC,
    run: Run | None = None,
) -> DataFrame:
    """Publish batches whose seven metrics are all at least ``min_metric``, and hold the others.

    Nothing is written until every batch is validated. A held batch's summary is written to
    ``<stage table>_held``, leaving any previously published version in place. Published batches
    are removed from the held table.

    Returns:
        One row per batch with its ``lowest_metric``, ``decision`` and ``visible_trips`` (the trip
        count now in the stage table).
    """
    spark = enriched.sparkSession
    validation, summary = run_concurrently(
        spark,
        [
            partial(validate_batches, enriched, batches),
            partial(checkpoint, summarise(enriched)),
        ],
    )
    meets_threshold = F.col("lowest_metric") >= min_metric
    decisions = (
        validation.groupBy(BATCH_COLUMNS)
        .agg(F.min("metric").alias("lowest_metric"))
        .withColumn("decision", F.when(meets_threshold, "published").otherwise("held"))
    )
    valid_batches = collect_batches(decisions.filter(meets_threshold))

    stage = StageTable.of(spark, lake)
    held_table = StageTable(spark, lake.held, lake.held_table)
    run_concurrently(
        spark,
        [
            partial(stage.replace, summary.filter(in_batches(valid_batches))),
            partial(
                held_table.replace,
                summary.filter(~in_batches(valid_batches)),
                valid_batches,
            ),
            partial(record_validation, validation, lake, run or Run.start()),
        ],
    )
    trip_counts = (
        stage.read()
        .groupBy(BATCH_COLUMNS)
        .agg(F.sum("total_trips").alias("visible_trips"))
    )
    return decisions.join(trip_counts, BATCH_COLUMNS, "left").fillna(
        0, subset=["visible_trips"]
    )


def run_gated_etl(
    spark: SparkSession,
    lake: Lake,
    batches: Sequence[Batch] | None = None,
    min_metric: float = MIN_METRIC,
) -> DataFrame:
    """Run :func:`publish_if_valid` on the given raw batches, or on all of them by default."""
    batches = list_batches(spark, lake.raw) if batches is None else batches
    trips = read_raw_trips(spark, lake.raw, batches)
    enriched = enrich(trips, read_zone_csv(spark, lake.zones))
    return publish_if_valid(
        enriched, create_string_df(spark, BATCH_COLUMNS, batches), lake, min_metric
    )
