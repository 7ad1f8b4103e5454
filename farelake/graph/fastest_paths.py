"""Zone-to-zone travel time matrix, computed as all-pairs shortest paths over observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import SECONDS_PER_HOUR
from farelake.layouts import ROUTE, TRIP_KEY
from farelake.operators.frames import all_not_null
from farelake.operators.ranks import linear_buckets, order_statistics
from farelake.operators.trips import duration_seconds
from farelake.runtime.workspace import checkpoint

MIN_LEG_TRIPS = 3
_PAIR_KEY = ["origin_id", "destination_id"]


def observed_legs(trips: DataFrame, min_trips: int = MIN_LEG_TRIPS) -> DataFrame:
    """Return the lower median ``seconds`` per inter-zone route with ``min_trips`` or more trips."""
    durations = (
        trips.filter(
            all_not_null(TRIP_KEY) & (F.col("pulocationid") != F.col("dolocationid"))
        )
        .select(*ROUTE, duration_seconds().alias("value"))
        .filter(F.col("value") > 0)
    )
    medians = order_statistics(
        durations, ROUTE, {"median": 0.5}, linear_buckets(4 * SECONDS_PER_HOUR)
    )
    legs = medians.filter(F.col("value_count") >= min_trips).select(
        *ROUTE, "median.below"
    )
    return legs.toDF(*_PAIR_KEY, "seconds")


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return ``fastest_seconds``, ``legs`` and any ``direct_seconds`` for each connected pair.

    Ties are broken by fewest legs. Each iteration doubles the maximum path length, so the number of
    iterations is logarithmic in the longest path. An optimal path of more than n legs starts with
    an optimal path of exactly n, so only those are extended.
    """
    legs = checkpoint(legs)
    # Pack duration and leg count into one integer to sort by duration first and use hash aggregation.
    scale = legs.count() + 1
    leg_count = F.col("cost") % scale
    num_partitions = legs.sparkSession.sparkContext.defaultParallelism

    paths = legs.select(*_PAIR_KEY, (F.col("seconds") * scale + 1).alias("cost"))
    max_legs = 1
    while not (frontier := paths.filter(leg_count == max_legs)).isEmpty():
        # The join fans out, so partition by core count rather than by input size.
        prefixes = frontier.repartition(num_partitions, "origin_id").toDF(
            "origin_id", "via", "head"
        )
        extended = (
            prefixes.join(paths.toDF("via", "destination_id", "tail"), "via")
            .filter(F.col("origin_id") != F.col("destination_id"))
            .select(*_PAIR_KEY, (F.col("head") + F.col("tail")).alias("cost"))
        )
        paths = checkpoint(
            paths.union(extended).groupBy(_PAIR_KEY).agg(F.min("cost").alias("cost"))
        )
        max_legs *= 2

    return paths.join(legs, _PAIR_KEY, "left").select(
        *_PAIR_KEY,
        F.call_function("div", F.col("cost"), F.lit(scale)).alias("fastest_seconds"),
        leg_count.cast("int").alias("legs"),
        F.col("seconds").alias("direct_seconds"),
    )
