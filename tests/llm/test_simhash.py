"""Test SimHash near-duplicate grouping against a brute-force reference."""

from random import Random

import numpy as np
import pytest
import xxhash

from farelake.llm.groups import find_local_roots
from farelake.llm.simhash import (
    find_fingerprint_edges,
    simhash_groups,
    count_shared_bytes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark):
    near_duplicates = [
        generate_text(seed, 400) + f" tail{variant}" * variant
        for seed in range(6)
        for variant in range(8)
    ]
    texts = [*EDGE_CASE_TEXTS, "a B", generate_text(99, 70_000), *near_duplicates]
    fingerprints = [reference_simhash(text) for text in texts]
    roots = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(roots)) < len(set(fingerprints))
    groups_df = simhash_groups(
        with_conflicting_columns(documents(spark, texts), "id", "node", "fingerprint")
    )
    assert collect_sorted_rows(groups_df) == [
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in range(len(texts))
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(7, "same"), (7, "same"), (None, "same"), (None, "quite another text")]
    actual = collect_sorted_rows(
        simhash_groups(documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(7, 7), (7, 7), (None, 7), (None, None)]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(simhash_groups(documents(spark, []))) == []


def test_count_shared_bytes_compares_by_position():
    fingerprint_bytes = np.random.default_rng(1).integers(
        3, size=(60, 8), dtype=np.uint8
    )
    expected = np.triu(
        (fingerprint_bytes[:, None] == fingerprint_bytes[None]).sum(axis=2), 1
    )
    assert (
        count_shared_bytes(fingerprint_bytes.view(np.int64).ravel()) == expected
    ).all()


@pytest.mark.parametrize("max_distance, shard_rows", [(4, 1024), (4, 16), (1, 16)])
def test_index_sharding_preserves_connected_components(spark, max_distance, shard_rows):
    rng = Random(3)
    fingerprints = set(range(0, 1 << 12, 37))
    for _ in range(150):
        base = rng.getrandbits(64)
        # Flip each bit in a different byte to minimize the number of matching bytes.
        byte_positions = rng.sample(range(8), max_distance + rng.randint(0, 1))
        fingerprints |= {
            base,
            base
            ^ sum(1 << 8 * position + rng.randrange(8) for position in byte_positions),
        }
    fingerprints = sorted(fingerprints)
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_fingerprint_edges(
        make_df(spark, zip(nodes), node="bigint"), max_distance, shard_rows
    )
    left, right = np.array(
        [[nodes.index(node) for node in edge] for edge in collect_sorted_rows(edges_df)]
    ).T
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert find_local_roots(len(nodes), left, right).tolist() == expected
