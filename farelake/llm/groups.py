"""Assign each document a group id from the edges between distinct contents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.components import connected_components
from farelake.operators.joins import lookup_join
from farelake.runtime.workspace import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component, given the edge endpoints.

    A task that emits only node-to-root edges outputs fewer edges than nodes, even for dense graphs.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component, to each (``id``, ``node``).

    Members share a component if they have the same node or their nodes are connected by ``edges``
    (``source``, ``target``). ``component_id`` is null only if every id in the component is null.
    """
    components = materialize(connected_components(edges))
    labelled = materialize(
        lookup_join(members, components, ["node"], "id", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    min_ids = (
        labelled.groupBy("component")
        .agg(F.min("id").alias("smallest"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return lookup_join(
        labelled, materialize(min_ids), ["component"], "id", "left"
    ).select("id", "node", F.coalesce("smallest", "id").alias("component_id"))
