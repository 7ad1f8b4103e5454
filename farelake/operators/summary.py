"""The borough-to-borough trip summary and its reconciliation against the raw data."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.functions.exact import (
    exact_sum,
    finite_count,
    rounded_ratio,
    rounded_sum_ratios,
)
from farelake.layouts import MEASURES, ROUTE
from farelake.operators.frames import alias_columns
from farelake.operators.joins import join_null_safe
from farelake.operators.trips import is_valid_trip
from farelake.operators.zones import (
    BOROUGH_PAIR,
    filter_valid_zones,
    join_zones,
    with_boroughs,
)

SUMMARY_KEY = [*BATCH_COLUMNS, *BOROUGH_PAIR]
SUMMARY_MEASURES = {
    "total_trips": "bigint",
    "avg_trip_distance": "double",
    "avg_trip_duration": "double",
    "avg_passenger_count": "double",
    "avg_total_amount": "double",
    "avg_tip_amount": "double",
    "avg_fare_amount": "double",
    "avg_extra": "double",
    "total_trip_distance": "double",
    "total_trip_duration": "double",
}
SUMMARY_COLUMNS = {**dict.fromkeys(BOROUGH_PAIR, "string"), **SUMMARY_MEASURES}


@cache
def _summary_aggregates() -> list[Column]:
    """Build the summary's aggregate expressions. Cached because every micro-batch needs them."""
    seconds = F.sum("duration_seconds")
    means = [(F.col(name), finite_count(F.col(name))) for name in MEASURES]
    distance = (F.col("trip_distance"), F.lit(1).cast("bigint"))
    return [
        F.count("vendorid").alias("total_trips"),
        rounded_ratio(seconds, F.count("duration_seconds") * 60).alias(
            "avg_trip_duration"
        ),
        rounded_ratio(seconds, F.lit(60)).alias("total_trip_duration"),
        rounded_sum_ratios([*means, distance]).alias("amounts"),
    ]


def summarise(enriched: DataFrame) -> DataFrame:
    """Aggregate trips by batch and borough pair, treating a null borough as its own group.

    ``total_trips`` counts only trips with a vendor, while the means and sums cover all trips.
    There are few groups, so partial aggregation leaves only a few rows per task to shuffle,
    regardless of skew.
    """
    amounts = [*(f"avg_{name}" for name in MEASURES), "total_trip_distance"]
    exprs = {name: f"amounts[{i}] AS {name}" for i, name in enumerate(amounts)}
    grouped = enriched.groupBy(SUMMARY_KEY).agg(*_summary_aggregates())
    return grouped.selectExpr(
        *SUMMARY_KEY, *(exprs.get(name, name) for name in SUMMARY_MEASURES)
    )


def step_row_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``row_count`` after each ``step`` of the monthly job, per batch.

    The trips are scanned once and aggregated by route. All step counts derive from that result.
    """
    is_valid = F.col("kept")
    routes = trips.groupBy(
        *BATCH_COLUMNS, *ROUTE, is_valid_trip().alias("kept")
    ).count()
    num_valid = F.sum(F.when(is_valid, F.col("count")).otherwise(0))
    before_join = routes.groupBy(BATCH_COLUMNS).agg(
        F.sum("count").alias("raw"),
        num_valid.alias("filtered"),
        num_valid.alias("with_duration"),
    )
    after_join = (
        with_boroughs(routes, zones)
        .groupBy(BATCH_COLUMNS)
        .agg(
            num_valid.alias("joined"),
            F.count_distinct(F.when(is_valid, F.struct(*BOROUGH_PAIR))).alias(
                "aggregated"
            ),
        )
    )
    steps = ["raw", "zones", "filtered", "with_duration", "joined", "aggregated"]
    return (
        before_join.join(after_join, BATCH_COLUMNS)
        .withColumn("zones", zones.agg(F.count("*")).scalar())
        .unpivot(BATCH_COLUMNS, steps, "step", "row_count")
    )


def reconcile(trips: DataFrame, zones: DataFrame, stage: DataFrame) -> DataFrame:
    """Reconcile source row counts and revenue with the stored summary, per batch.

    ``raw_rows - dropped_rows + multiplied_rows - vendorless_rows`` equals ``stage_trips`` when
    the summary is up to date. The lookup is aggregated to a count per id to avoid join fan-out.
    """
    zone_counts = filter_valid_zones(zones).groupBy("zone_id").count()
    annotated = trips.withColumn("kept", is_valid_trip())
    for location in ROUTE:
        annotated = join_zones(
            annotated, zone_counts.toDF("zone_id", f"{location}_rows"), location
        )

    is_valid = F.col("kept")
    fanout = F.coalesce("pulocationid_rows", F.lit(1)) * F.coalesce(
        "dolocationid_rows", F.lit(1)
    )
    source_aggs = {
        "raw_rows": F.count("*"),
        "dropped_rows": F.count_if(~is_valid),
        "multiplied_rows": F.sum(F.when(is_valid, fanout - 1)),
        "vendorless_rows": F.sum(F.when(is_valid & F.col("vendorid").isNull(), fanout)),
        "kept_revenue": exact_sum(F.when(is_valid, F.col("total_amount"))),
    }
    stage_aggs = {
        "stage_trips": F.sum("total_trips"),
        "stage_revenue": exact_sum(
            F.col("avg_total_amount"), weight=F.col("total_trips")
        ),
    }
    return (
        annotated.groupBy(BATCH_COLUMNS)
        .agg(*alias_columns(source_aggs))
        .join(
            stage.groupBy(BATCH_COLUMNS).agg(*alias_columns(stage_aggs)),
            BATCH_COLUMNS,
            "left",
        )
        .fillna(0)
        .select(
            *BATCH_COLUMNS,
            "raw_rows",
            "dropped_rows",
            "multiplied_rows",
            "vendorless_rows",
            "stage_trips",
            "kept_revenue",
            "stage_revenue",
        )
    )


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return summary rows that were added or removed, or whose trip count or distance changed."""

    def select_totals(summary: DataFrame, prefix: str) -> DataFrame:
        return summary.select(
            *SUMMARY_KEY,
            F.col("total_trips").alias(f"{prefix}_trips"),
            F.col("total_trip_distance").alias(f"{prefix}_distance"),
        )

    same_trips = F.col("old_trips") == F.col("new_trips")
    same_distance = F.col("old_distance").eqNullSafe(F.col("new_distance"))
    change_kind = (
        F.when(F.col("old_trips").isNull(), "added")
        .when(F.col("new_trips").isNull(), "removed")
        .when(~(same_trips & same_distance), "changed")
    )
    return (
        join_null_safe(
            select_totals(old, "old"), select_totals(new, "new"), SUMMARY_KEY, "full"
        )
        .select(
            *SUMMARY_KEY,
            change_kind.alias("change_kind"),
            "old_trips",
            "new_trips",
            "old_distance",
            "new_distance",
        )
        .filter(F.col("change_kind").isNotNull())
    )
