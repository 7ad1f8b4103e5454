import random

import numpy as np
import pytest

from farelake.graph import queries
from farelake.graph.communities import find_communities, build_zone_edges
from farelake.graph.fastest_paths import fastest_paths
from farelake.graph.flow_rank import flow_rank
from farelake.operators.components import connected_components
from farelake.plain_sql import load_sql
from tests.support import (
    make_batched_trips_df,
    make_df,
    collect_sorted_rows,
    make_trip,
    make_zones_df,
)


def build_weight_matrix(routes):
    zones = sorted({zone for route in routes for zone in route})
    zone_to_index = {zone: index for index, zone in enumerate(zones)}
    weights = np.zeros((len(zones), len(zones)))
    for origin, destination in routes:
        weights[zone_to_index[origin], zone_to_index[destination]] += 1
    return zones, weights


def reference_pagerank(routes):
    zones, weights = build_weight_matrix(routes)
    num_zones = len(zones)
    out_degrees = weights.sum(1)
    transition_matrix = np.where(
        out_degrees[:, None] > 0,
        weights / np.maximum(out_degrees, 1)[:, None],
        1 / num_zones,
    )
    scores = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    approx_scores = (pytest.approx(score, abs=1e-9) for score in scores)
    return list(zip(zones, out_degrees, weights.sum(0), approx_scores))


def test_flow_rank_matches_reference_pagerank(spark, data_dir, duck):
    table_routes = duck.sql(
        f"""SELECT table_name, list([pulocationid, dolocationid])
            FROM ({load_sql("sources/all_trips")}) WHERE has_route GROUP BY 1 ORDER BY 1"""
    ).fetchall()
    assert collect_sorted_rows(queries.zone_flow_rank(spark, data_dir)) == [
        (table_name, *row)
        for table_name, routes in table_routes
        for row in reference_pagerank(routes)
    ]


def test_flow_rank_handles_dangling_nodes_self_loops_and_unreachable_zones(spark):
    routes = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (4, 3), (4, 5)]
    ranks_df = flow_rank(
        make_batched_trips_df(spark, [make_trip(route=route) for route in routes])
    )
    assert collect_sorted_rows(ranks_df.drop("table_name")) == reference_pagerank(
        routes
    )


def floyd_warshall(edges):
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    direct_seconds = {edge[:2]: edge[2] for edge in edges}
    cost = np.full((len(zones), len(zones)), np.inf)
    for (origin, destination), seconds in direct_seconds.items():
        cost[zones.index(origin), zones.index(destination)] = seconds * 1000 + 1
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (
            origin,
            destination,
            *divmod(int(cost[i, j]), 1000),
            direct_seconds.get((origin, destination)),
        )
        for i, origin in enumerate(zones)
        for j, destination in enumerate(zones)
        if i != j and cost[i, j] < np.inf
    ]


def test_fastest_paths_match_floyd_warshall(spark, data_dir, duck):
    edges = duck.sql(load_sql("graph/observed_legs")).fetchall()
    assert collect_sorted_rows(
        queries.zone_fastest_paths(spark, data_dir)
    ) == floyd_warshall(edges)


def test_fastest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(zone, zone + 1, 10) for zone in range(40)] + [
        (0, 5, 50),
        (0, 40, 999),
        (40, 0, 1),
    ]
    edges_df = make_df(
        spark, edges, origin_id="bigint", destination_id="bigint", seconds="bigint"
    )
    assert collect_sorted_rows(fastest_paths(edges_df)) == floyd_warshall(edges)


def test_community_modularity_is_locally_optimal(spark, data_dir, duck):
    routes = duck.sql(
        f"""SELECT pulocationid, dolocationid FROM ({load_sql("sources/all_trips")})
            WHERE pulocationid <> dolocationid"""
    ).fetchall()
    zones_sql = load_sql("operators/zones")
    boroughs = dict(
        duck.sql(
            f"SELECT zone_id, min(borough) FROM ({zones_sql}) GROUP BY 1"
        ).fetchall()
    )
    zones, directed_weights = build_weight_matrix(routes)
    weights = directed_weights + directed_weights.T
    degrees = weights.sum(1)

    actual = collect_sorted_rows(queries.zone_flow_communities(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(zones, degrees))
    if not actual:
        return
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    labels = np.array([row[2] for row in actual])
    modularity = compute_modularity(labels)
    assert [row[3] for row in actual] == pytest.approx([modularity] * len(zones))
    assert (
        modularity
        >= compute_modularity(np.array([repr(boroughs.get(zone)) for zone in zones]))
        - 1e-9
    )
    for community in set(labels):
        assert community == min(np.array(zones)[labels == community])
        for zone_index in range(len(zones)):
            candidate_labels = labels.copy()
            candidate_labels[zone_index] = community
            assert compute_modularity(candidate_labels) <= modularity + 0.001


def test_communities_follow_trip_flows_across_boroughs(spark):
    communities = [[1, 2, 3], [4, 5, 6]]
    routes = [
        (a, b) for community in communities for a in community for b in community
    ] + [(3, 4)]
    zones_df = make_zones_df(
        spark, [(str(zone), "Bronx" if zone < 5 else "EWR") for zone in range(7)]
    )
    edges_df = build_zone_edges(
        make_batched_trips_df(spark, [make_trip(route=route) for route in routes])
    )
    assert collect_sorted_rows(
        find_communities(edges_df, zones_df), "location_id", "community_id"
    ) == [(zone, community[0]) for community in communities for zone in community]


def test_connected_components_of_shuffled_chains(spark):
    nodes = list(range(600))
    random.Random(5).shuffle(nodes)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(7, 7)]
    components_df = connected_components(
        make_df(spark, edges, source="bigint", target="bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
