"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number of
edges never grows. Edges concentrate on a few high-degree nodes as stars form, so each iteration
salts those hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import hot_key_join
from farelake.runtime.session import get_shuffle_partitions
from farelake.runtime.workspace import checkpoint

# Several splits can hash to the same task, so keep each well below the average edges per task.
SPLITS_PER_TASK = 4
MIN_EDGES_PER_SPLIT = 32


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).toDF("parent", "smallest")
    return hot_key_join(edges, grandparents, "parent", "node", hot_keys, "left").select(
        "node",
        F.coalesce("smallest", "parent").alias("parent"),
        F.col("parent").alias("former"),
    )


def _small_star(edges: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        hot_key_join(edges, _min_parents(edges), "node", "former", hot_keys)
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _collect_graph_stats(edges: DataFrame) -> tuple[int, dict[int, int]]:
    """Return the number of unconverged nodes and a mapping of hot key hash to split count.

    A node is unconverged if it has a parent and at least one other edge. Each edge has two
    endpoints, so there are at most ``2 * SPLITS_PER_TASK`` hot keys per shuffle partition.
    """
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(edges.sparkSession)
    split_size = max(edges.count() // num_splits, MIN_EDGES_PER_SPLIT)
    degree = F.col("degree")
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    hot_key = F.when(
        degree > split_size, F.struct(F.xxhash64("end"), F.ceil(degree / split_size))
    )
    is_unconverged = (F.col("side") == 0) & (degree > 1)
    num_unconverged, hot_keys = degrees.agg(
        F.count_if(is_unconverged), F.collect_list(hot_key)
    ).first()
    return num_unconverged, dict(hot_keys)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected ``source``-``target`` edges to its ``component``.

    A component is identified by its smallest node, which has no output row of its own. Nodes can
    be of any orderable Spark type.
    """
    parent_edges = checkpoint(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("parent"),
        )
        .distinct()
    )
    while True:
        num_unconverged, hot_keys = _collect_graph_stats(parent_edges)
        if not num_unconverged:
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = checkpoint(
            _small_star(_large_star(parent_edges, hot_keys), hot_keys)
        )
