"""Weighted PageRank of zones, modelling a vehicle as a random walk on the trip graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.layouts import ROUTE
from farelake.operators.frames import all_not_null, alias_columns
from farelake.runtime.workspace import checkpoint

DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_PER_CHECKPOINT = 8


def _build_nodes(routes: DataFrame) -> DataFrame:
    """Build each table's zone nodes with trip counts, plus a virtual hub (null ``location_id``)."""
    location_ids = F.array(*ROUTE, F.lit(None))
    endpoints = routes.select(
        "*", F.posexplode(location_ids).alias("end", "location_id")
    )
    return endpoints.groupBy("table_name", "location_id").agg(
        F.sum(F.when(F.col("end") == 0, F.col("count")).otherwise(0)).alias(
            "trips_out"
        ),
        F.sum(F.when(F.col("end") == 1, F.col("count")).otherwise(0)).alias("trips_in"),
    )


def _build_transitions(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the transition probabilities (``share``) from each ``node`` to each ``target``.

    Dangling nodes link to the hub, which links uniformly to all zones. Zone scores then converge to
    a multiple of their PageRank without a global sum in every iteration. A zero-weight self-loop on
    each node carries its previous score forward.
    """
    origins = nodes.withColumnRenamed("location_id", "pulocationid")
    destinations = nodes.selectExpr(
        "table_name", "location_id AS dolocationid", "node AS target"
    )
    trip_edges = (
        routes.join(origins, ["table_name", "pulocationid"])
        .join(destinations, ["table_name", "dolocationid"])
        .select("node", "target", (F.col("count") / F.col("trips_out")).alias("share"))
    )

    node = F.col("node")
    hub = F.col("hub")
    is_zone = F.col("location_id").isNotNull()
    hubs = nodes.groupBy("table_name").agg(
        F.max(F.when(~is_zone, node)).alias("hub"),
        F.count("location_id").alias("zones"),
    )
    virtual_edges = [
        (node, node, F.lit(0.0)),
        (node, hub, (is_zone & (F.col("trips_out") == 0)).cast("double")),
        (hub, node, is_zone.cast("double") / F.col("zones")),
    ]
    edge_array = F.array(
        *(
            F.struct(*alias_columns(dict(zip(trip_edges.columns, edge))))
            for edge in virtual_edges
        )
    )
    return trip_edges.unionByName(
        nodes.join(hubs, "table_name").select(F.inline(edge_array))
    )


def _pagerank_step(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    return (
        transitions.join(scores.hint("shuffle_hash"), "node")
        .groupBy("target")
        .agg(
            (1 - damping + damping * F.sum(F.col("share") * F.col("score"))).alias(
                "score"
            ),
            F.max(F.when(F.col("node") == F.col("target"), F.col("score"))).alias(
                "previous"
            ),
        )
        .withColumnRenamed("target", "node")
    )


def flow_rank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``trips_out``, ``trips_in`` and the PageRank ``score`` for each table and zone.

    Scores sum to 1 per table. Trips are aggregated into weighted routes once, and all iterations
    run on those until every table's scores are within ``tolerance`` of their limit in L1 distance.
    """
    routes = checkpoint(
        trips.filter(all_not_null(ROUTE)).groupBy("table_name", *ROUTE).count()
    )
    # Checkpoint to keep the node ids stable, since they would otherwise depend on row order.
    nodes = checkpoint(
        _build_nodes(routes).withColumn("node", F.monotonically_increasing_id())
    )
    transitions = checkpoint(_build_transitions(routes, nodes))

    (min_node_count,) = nodes.groupBy("table_name").count().agg(F.min("count")).first()
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    error = math.inf
    while error > tolerance:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _pagerank_step(scores, transitions, damping)
        scores = checkpoint(scores)
        (delta,) = scores.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()
        error = delta / min_node_count * damping / (1 - damping) if delta else 0

    zones = nodes.filter(F.col("location_id").isNotNull()).join(scores, "node")
    totals = zones.groupBy("table_name").agg(F.sum("score").alias("total"))
    return (
        zones.join(totals, "table_name")
        .withColumn("score", F.col("score") / F.col("total"))
        .select("table_name", "location_id", "trips_out", "trips_in", "score")
    )
