"""Approximate the most frequent routes (heavy hitters) in a trip stream with a fixed-size summary.

This is the mergeable form of the Misra-Gries summary; see Agarwal et al., "Mergeable Summaries",
PODS 2012. After N trips, a counter never overestimates its route's true count and underestimates it
by at most N / (MAX_COUNTERS + 1), regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.layouts import ROUTE, YELLOW
from farelake.operators.frames import all_not_null
from farelake.streaming.runner import StreamJob, TripFeed

ROUTE_FEED = TripFeed([YELLOW], ROUTE)

MAX_COUNTERS = 2_000
MIN_SUPPORT = 0.002

# An extra row with a null route holds the total trip count.
SUMMARY_SCHEMA = "pulocationid bigint, dolocationid bigint, trips bigint"


def _is_total_row() -> Column:
    return F.col("pulocationid").isNull()


def count_routes(trips: DataFrame) -> DataFrame:
    """Return exact trip counts per route plus a total row, with no limit on the summary size."""
    route_counts = trips.filter(all_not_null(ROUTE)).groupBy(ROUTE).count()
    return route_counts.groupingSets([ROUTE, []], *ROUTE).agg(
        F.sum("count").alias("trips")
    )


def merge_summaries(
    one: DataFrame, other: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Sum two summaries, then decrement every route by the largest evicted count."""
    row_limit = counters + 2
    top_counts = (
        one.unionByName(other)
        .groupBy(ROUTE)
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.desc("trips"), *ROUTE)
        .limit(row_limit)
    )
    decrement = top_counts.agg(
        F.when(F.count("*") == row_limit, F.min("trips")).otherwise(0)
    ).scalar()
    adjusted_count = F.col("trips") - F.when(_is_total_row(), 0).otherwise(decrement)
    return top_counts.withColumn("trips", adjusted_count).filter(F.col("trips") > 0)


def frequent_routes(
    summary: DataFrame, min_support: float = MIN_SUPPORT, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return routes whose share of all trips may reach ``min_support``, with no false negatives."""
    total_trips = summary.filter(_is_total_row()).select("trips").scalar()
    return (
        summary.filter(~_is_total_row())
        .select(
            *ROUTE,
            F.col("trips").alias("estimated_trips"),
            total_trips.alias("all_trips"),
        )
        .filter(
            F.col("estimated_trips")
            >= F.col("all_trips") * (min_support - 1 / counters)
        )
    )


def update_frequent_routes(job: StreamJob) -> DataFrame:
    """Merge new trips into the stored summary and return its frequent routes."""
    summary_table = job.table("route-counters", SUMMARY_SCHEMA)
    job.run(
        job.read_trips(ROUTE_FEED),
        lambda trips, batch_id: summary_table.merge(
            count_routes(trips), merge_summaries, batch_id
        ),
    )
    return frequent_routes(summary_table.read())
