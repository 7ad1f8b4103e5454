"""Zone graph queries, each run over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.graph.communities import find_communities, build_zone_edges
from farelake.graph.fastest_paths import fastest_paths, observed_legs
from farelake.graph.flow_rank import flow_rank
from farelake.sources import tables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones of each service type by trip-weighted PageRank."""
    return flow_rank(tables.read_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between zones, including pairs with few direct trips."""
    return fastest_paths(observed_legs(tables.read_trips(spark, data_dir)))


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into communities by trip flow, as an alternative to reporting by borough."""
    edges = build_zone_edges(tables.read_trips(spark, data_dir))
    return find_communities(edges, tables.read_zones(spark, data_dir))
