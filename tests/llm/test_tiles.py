"""Test that tiling splits skewed buckets across tasks without dropping candidate pairs."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from farelake.llm.groups import find_local_roots
from farelake.llm.tiles import assign_tiles, assign_tiles_with_blocks
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_rows


def test_tiles_have_bounded_size_and_cover_all_candidate_pairs(spark):
    members_df = spark.range(205).selectExpr("id AS node", "id div 200 AS bucket")
    tiled_df = assign_tiles(members_df, 20, settled=F.col("node") >= 50)
    nodes_by_tile = defaultdict(list)
    for bucket, tile, node in collect_sorted_rows(tiled_df, "bucket", "tile", "node"):
        nodes_by_tile[bucket, tile].append(node)
    covered_pairs = {
        pair for nodes in nodes_by_tile.values() for pair in combinations(nodes, 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(200), 2) if pair[0] < 50
    }
    assert max(map(len, nodes_by_tile.values())) <= 60
    assert nodes_by_tile[1, 0] == [200, 201, 202, 203, 204]


def test_each_member_has_one_first_tile_shared_by_its_block(spark):
    members_df = spark.range(205).selectExpr("id AS node", "id div 200 AS bucket")
    first_tiles_df = assign_tiles_with_blocks(
        members_df, 20, settled=F.col("node") >= 50
    ).filter("is_first_tile")
    assert collect_sorted_rows(first_tiles_df, "node") == collect_sorted_rows(
        members_df, "node"
    )
    assignments = set(collect_sorted_rows(first_tiles_df, "bucket", "block", "tile"))
    assert (
        len(assignments)
        == len({assignment[:2] for assignment in assignments})
        == 3 + 8 + 1
    )


def test_local_root_is_smallest_node_in_component():
    left, right = np.random.default_rng(0).integers(300, size=(2, 220))
    edges = {frozenset(pair) for pair in zip(left, right)}
    expected = brute_force_components(range(300), lambda a, b: {a, b} in edges)
    assert find_local_roots(300, left, right).tolist() == expected
