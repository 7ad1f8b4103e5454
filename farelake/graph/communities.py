"""Modularity-based community detection: find groups of zones that trips mostly stay within.

This is the Louvain local moving phase (Blondel et al., "Fast unfolding of communities in large
networks", 2008), initialised from the boroughs. Moving many zones at once can overshoot, so an
iteration is accepted only if modularity increases; otherwise it is retried with fewer moves.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.layouts import ROUTE
from farelake.operators.zones import with_zone_label
from farelake.runtime.workspace import checkpoint

# Convergence threshold: stop when no single move would increase modularity by more than this.
MIN_GAIN = 1e-4


class _CommunityEvaluation(NamedTuple):
    zones: DataFrame
    modularity: float
    best_gain: float
    best_mover: int


def build_zone_edges(trips: DataFrame) -> DataFrame:
    """Build symmetric ``(location_id, neighbour)`` edges weighted by trips, without self-loops."""
    routes = (
        trips.filter(F.col("pulocationid") != F.col("dolocationid"))
        .groupBy(ROUTE)
        .count()
    )
    directed_edges = (
        F.struct(F.col(src).alias("location_id"), F.col(dst).alias("neighbour"))
        for src, dst in (ROUTE, ROUTE[::-1])
    )
    return (
        routes.select(F.inline(F.array(*directed_edges)), "count")
        .groupBy("location_id", "neighbour")
        .agg(F.sum("count").alias("weight"))
    )


def _evaluate_communities(
    zones: DataFrame, edges: DataFrame, total_degree: int
) -> _CommunityEvaluation:
    """Compute modularity, plus each zone's best community and the ``gain`` from moving to it."""
    volumes = zones.groupBy(F.col("community").alias("option")).agg(
        F.sum("trips").alias("volume")
    )
    neighbour_communities = edges.join(
        zones.select(F.col("location_id").alias("neighbour"), "community"), "neighbour"
    )
    candidates = (
        neighbour_communities.select("location_id", "community", "weight")
        .union(zones.select("location_id", "community", F.lit(0)))
        .groupBy("location_id", F.col("community").alias("option"))
        .agg(F.sum("weight").alias("weight"))
    )
    degree_fraction = F.col("trips") / total_degree
    is_current = F.col("option") == F.col("community")
    volume_without_zone = F.col("volume") - F.when(
        is_current, F.col("trips")
    ).otherwise(0)
    # Observed minus expected fraction of trips between the zone and the candidate's other zones.
    affinity = (F.col("weight") - degree_fraction * volume_without_zone) / total_degree
    current_affinity = F.max(F.when(is_current, affinity))
    best = F.max(F.struct(affinity.alias("pull"), is_current, "option"))
    scored_zones = checkpoint(
        candidates.join(volumes, "option")
        .join(zones, "location_id")
        .groupBy("location_id", "trips", "community")
        .agg(
            (current_affinity - degree_fraction * degree_fraction).alias(
                "contribution"
            ),
            (2 * (best["pull"] - current_affinity)).alias("gain"),
            best["option"].alias("best"),
        )
    )
    totals = scored_zones.agg(
        F.sum("contribution"), F.max(F.struct("gain", "location_id"))
    ).first()
    return _CommunityEvaluation(scored_zones, totals[0], *totals[1])


def find_communities(
    edges: DataFrame, lookup: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return each zone's ``trips`` and ``community_id``, along with the overall ``modularity``.

    A community's id is its smallest zone id. Modularity is never lower than grouping by borough.
    """
    edges = checkpoint(edges)
    degrees = edges.groupBy("location_id").agg(F.sum("weight").alias("trips"))
    zones = with_zone_label(degrees, lookup, "location_id", "borough", "borough")
    zones = checkpoint(
        zones.withColumn("community", F.xxhash64("borough")).drop("borough")
    )
    (total_degree,) = zones.agg(F.sum("trips")).first()

    current = (
        _evaluate_communities(zones, edges, total_degree)
        if total_degree
        else _CommunityEvaluation(zones, 0.0, 0.0, 0)
    )
    stride = 1
    for iteration in count():
        if current.best_gain <= min_gain:
            break
        # Always include the best move, which on its own is guaranteed to increase modularity.
        is_sampled = (
            F.pmod(F.xxhash64("location_id", F.lit(iteration)), F.lit(stride)) == 0
        )
        should_move = is_sampled | (F.col("location_id") == current.best_mover)
        community = (
            F.when(should_move, F.col("best"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        proposed = _evaluate_communities(
            current.zones.select("location_id", "trips", community), edges, total_degree
        )
        if proposed.modularity > current.modularity + min_gain / 2:
            current, stride = proposed, max(1, stride // 2)
        else:
            stride *= 4

    community_ids = current.zones.groupBy("community").agg(
        F.min("location_id").alias("community_id")
    )
    return current.zones.join(community_ids, "community").select(
        "location_id",
        "trips",
        "community_id",
        F.lit(current.modularity).alias("modularity"),
    )
