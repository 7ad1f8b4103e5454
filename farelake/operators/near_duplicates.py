"""Cluster near-duplicate trips whose timestamps differ slightly because of clock skew.

Each trip is a point (pickup, dropoff) on a grid of square cells as wide as the tolerance. All
points in a cell therefore match each other, and any other match must be in an adjacent cell.
Clusters are the connected components of cells. This avoids pairwise comparison of trips, however
dense the data is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    time_bucket,
)
from farelake.layouts import DROPOFF, PICKUP
from farelake.operators.components import connected_components
from farelake.operators.frames import all_not_null
from farelake.runtime.workspace import checkpoint

TOLERANCE_SECONDS = 15

# Offsets to the preceding adjacent cells. The following ones are covered by symmetry.
_EARLIER_NEIGHBOURS = [(-1, -1), (-1, 0), (-1, 1), (0, -1)]
_CELLS_PER_BLOCK = 128


def _offset_cell(pickup_offset: int = 0, dropoff_offset: int = 0) -> Column:
    return F.struct(
        "shared",
        (F.col("pickup_slot") + pickup_offset).alias("pickup_slot"),
        (F.col("dropoff_slot") + dropoff_offset).alias("dropoff_slot"),
    )


def _aggregate_points(
    trips: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Aggregate trips by cell and pickup time. Matching needs only the min and max dropoff."""
    return (
        trips.filter(all_not_null([*keys, PICKUP, DROPOFF]))
        .groupBy(
            *keys, PICKUP, time_bucket(F.col(DROPOFF), tolerance).alias("dropoff_slot")
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(DROPOFF).alias("earliest"),
            F.max(DROPOFF).alias("latest"),
        )
        .withColumn("pickup_slot", time_bucket(F.col(PICKUP), tolerance))
    )


def _drop_isolated_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop single trips with no other pickup in the same or an adjacent time slot.

    This removes most points. The neighbour search is partitioned into short time blocks, so points
    on a block boundary are always kept.
    """
    slot = F.col("pickup_slot")
    block_window = Window.partitionBy(*keys, "block").orderBy("pickup_slot")
    is_candidate = (
        (F.col("rows") > 1)
        | F.pmod(slot, F.lit(_CELLS_PER_BLOCK)).isin(0, _CELLS_PER_BLOCK - 1)
        | (slot - F.lag(slot).over(block_window) <= 1)
        | (F.lead(slot).over(block_window) - slot <= 1)
    )
    return (
        points.withColumn("block", F.floor(slot / _CELLS_PER_BLOCK))
        .withColumn("may_link", is_candidate)
        .filter("may_link")
        .select(
            F.struct(*keys).alias("shared"),
            "pickup_slot",
            "dropoff_slot",
            "rows",
            epoch_micros(F.col(PICKUP)).alias("pickup"),
            epoch_micros(F.col("earliest")).alias("earliest"),
            epoch_micros(F.col("latest")).alias("latest"),
        )
    )


def _find_linked_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Return edges between adjacent cells that contain points within the tolerance of each other.

    Each point is replicated as a probe into the preceding neighbours of its cell. In descending
    pickup order, the cell's local points that sort before a probe are those whose pickup is within
    the tolerance. The running min and max of their dropoffs determine whether any of them also has
    a dropoff within the tolerance.
    """
    tolerance_us = tolerance * MICROS_PER_SECOND
    cells = F.array(
        _offset_cell(), *(_offset_cell(*offset) for offset in _EARLIER_NEIGHBOURS)
    )
    is_local = F.col("step") == 0
    window = Window.partitionBy("target").orderBy(F.desc("position"))
    within_tolerance = (
        F.max(F.when(is_local, F.col("latest"))).over(window)
        >= F.col("earliest") - tolerance_us
    ) & (
        F.min(F.when(is_local, F.col("earliest"))).over(window)
        <= F.col("latest") + tolerance_us
    )
    return (
        points.select("*", F.posexplode(cells).alias("step", "target"))
        .withColumn(
            "position", F.col("pickup") - F.when(is_local, 0).otherwise(tolerance_us)
        )
        .withColumn("in_reach", within_tolerance)
        .filter(F.col("in_reach") & ~is_local)
        .select(_offset_cell().alias("source"), "target")
    )


def near_duplicate_clusters(
    trips: DataFrame, keys: Sequence[str], tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return one row per cluster of two or more near-duplicate trips.

    Two trips match if their ``keys`` columns are equal and both their pickups and their dropoffs
    are within the tolerance. Clusters are the transitive closure of these matches. Each row has
    the cluster's ``row_count``, its first and last pickup, and the ``first_dropoff`` among the
    trips with the first pickup.
    """
    points = checkpoint(
        _drop_isolated_points(_aggregate_points(trips, keys, tolerance_seconds), keys)
    )
    components = connected_components(_find_linked_cells(points, tolerance_seconds))
    return (
        points.withColumn("node", _offset_cell())
        .join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("cluster"))
        .agg(
            F.min(F.struct("pickup", "earliest")).alias("first"),
            F.max("pickup").alias("last"),
            F.sum("rows").alias("row_count"),
        )
        .filter(F.col("row_count") > 1)
        .select(
            "cluster.shared.*",
            from_epoch_micros(F.col("first.pickup")).alias("first_pickup"),
            from_epoch_micros(F.col("first.earliest")).alias("first_dropoff"),
            from_epoch_micros(F.col("last")).alias("last_pickup"),
            "row_count",
        )
    )
