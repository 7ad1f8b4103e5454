"""Test the edit embedding, exact edit distance, and grouping by LSH banding and verification."""

from itertools import count
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm.edit_distance import (
    DISTANCE_EXCEEDED,
    EditDistanceVerifier,
    edit_distance,
    verified_distance,
)
from farelake.llm.edit_embedding import EditEmbedding
from farelake.llm.edit_groups import _merge_buckets, edit_distance_groups
from farelake.llm.edit_segments import segment_keys
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EMBEDDING = EditEmbedding()
REFILLS = EMBEDDING.refills()


def reference_fingerprint(text):
    """Compute the fingerprint without vectorization, running each random walk step by step."""
    samples = bytearray(EMBEDDING.size)
    samples_per_walk = EMBEDDING.size // EMBEDDING.walks
    for walk in range(EMBEDDING.walks):
        bit_generator = np.random.PCG64([EMBEDDING.seed, 0])
        position = 0
        for step in count():
            if position == len(text):
                break
            symbol = ord(text[position]) + 1
            for reservoir, key in REFILLS.get(step, ()):
                if reservoir // samples_per_walk == walk:
                    samples[reservoir] = symbol * key % 2**32 >> 24
            position += (
                symbol * int(bit_generator.random_raw(EMBEDDING.walks)[walk]) % 2**32
                >> 31
            )
    return bytes(samples)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(text, num_edits, seed):
    """Apply random single-character deletions, insertions and substitutions to the text."""
    rng = Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(1, ""), (0, "x"), (1, "y")])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def share_a_band(first, second):
    return (first == second).reshape(-1, EMBEDDING.band_bytes).all(axis=1).any()


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300)]
    actual = collect_sorted_rows(
        documents(spark, texts), "doc_id", EMBEDDING.fingerprint(F.col("text"))
    )
    assert actual == [
        (i, reference_fingerprint(text or "")) for i, text in enumerate(texts)
    ]


def test_similarity_and_bands_compare_fingerprints_by_position(spark):
    first = F.lit(bytes(256))
    second = F.lit(bytes(20) + b"\x01" * 236)
    num_shared_bands = F.size(
        F.array_intersect(EMBEDDING.bands(first), EMBEDDING.bands(second))
    )
    assert collect_sorted_rows(
        spark.range(1), EMBEDDING.likeness(first, second), num_shared_bands
    ) == [(20 / 256, 2)]


def test_similarity_decreases_with_edit_distance_and_covers_full_text():
    text = generate_text(0, 500)
    long_text = generate_text(1, 12_000)
    variants = [
        text,
        *(add_typos(text, num_edits, 1) for num_edits in (1, 10, 100)),
        generate_text(2, 500),
    ]
    fingerprints = EMBEDDING.walk(
        [*variants, long_text, long_text[:-8000] + "z" * 8000], REFILLS
    )
    similarity = (fingerprints[:5] == fingerprints[0]).mean(axis=1)
    assert (
        similarity[0] == 1
        and (np.diff(similarity[1:]) < 0).all()
        and similarity[-1] < 0.2
    )
    assert 0.8 < (fingerprints[5] == fingerprints[6]).mean() < 0.97


def test_banding_finds_near_duplicates_without_false_positives():
    texts = [generate_text(seed, 300) for seed in range(100)]
    duplicates = [
        add_typos(text, len(text) // 100, seed) for seed, text in enumerate(texts)
    ]
    fingerprints = EMBEDDING.walk(texts, REFILLS)
    duplicate_fingerprints = EMBEDDING.walk(duplicates, REFILLS)
    assert sum(map(share_a_band, fingerprints, duplicate_fingerprints)) >= 90
    assert not any(map(share_a_band, fingerprints, duplicate_fingerprints[1:]))


@pytest.mark.parametrize("length", [100, 2000, 10_000, 30_000, 130_000])
def test_segment_keys_find_near_duplicates_at_threshold_for_any_length(length):
    texts = [generate_text(seed, length // 4)[:length] for seed in range(20)]
    keys = np.array([segment_keys(text) for text in texts])
    randomly_edited = [
        add_typos(text, length // 50, seed) for seed, text in enumerate(texts)
    ]
    # Evenly spaced edits corrupt the most segments; deleting a prefix shifts all remaining text.
    evenly_edited = [
        "".join(text[i : i + 49] + "#" for i in range(0, length, 50)) for text in texts
    ]
    for duplicates in (
        randomly_edited,
        evenly_edited,
        [text[length // 50 :] for text in texts],
    ):
        assert (keys == [segment_keys(duplicate) for duplicate in duplicates]).any(
            axis=1
        ).mean() >= 0.9
    assert len(np.unique(keys)) == keys.size


def test_segment_keys_find_near_duplicates_of_repetitive_texts():
    texts = [generate_text(seed, 5) * 300 for seed in range(20)]
    pairs = [(text, add_typos(text, len(text) // 50, 0)) for text in texts]
    assert (
        sum(
            (segment_keys(first) == segment_keys(second)).any()
            for first, second in pairs
        )
        >= 18
    )


def test_long_near_duplicates_at_threshold_are_grouped(spark):
    texts = [
        generate_text(size, size // 4)[:size]
        for size in (2000, 10_000, 30_000, 60_000, 130_000)
    ]
    duplicates = [add_typos(text, len(text) // 50, 0) for text in texts]
    actual = collect_sorted_rows(
        edit_distance_groups(documents(spark, texts + duplicates))
    )
    assert actual == [(i, i % 5) for i in range(10)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab😀\0", max_size=30), st.text("ab😀\0", max_size=30), st.floats(0, 1))
def test_edit_distance_is_exact_within_threshold(first, second, max_edit_ratio):
    expected = reference_edit_distance(first, second)
    within_threshold = expected <= max_edit_ratio * max(len(first), len(second))
    assert edit_distance(first, second, max_edit_ratio) == (
        expected if within_threshold else None
    )


@settings(deadline=None, database=None, max_examples=100)
@given(st.lists(st.text("ab😀\0", max_size=30), max_size=6), st.floats(0, 1))
def test_batch_verification_is_exact_and_prefilter_keeps_true_matches(
    texts, max_edit_ratio
):
    pairs = np.indices((len(texts), len(texts))).reshape(2, -1)
    verifier = EditDistanceVerifier(texts, max_edit_ratio)
    expected = np.array(
        [reference_edit_distance(first, second) for first in texts for second in texts]
    )
    within_threshold = expected <= [
        max_edit_ratio * max(len(first), len(second))
        for first in texts
        for second in texts
    ]
    assert (
        verifier.distances(*pairs).tolist()
        == np.where(within_threshold, expected, DISTANCE_EXCEEDED).tolist()
    )
    assert verifier.may_be_close(*pairs)[within_threshold].all()


def test_verified_distance_is_null_for_null_and_dissimilar_texts(spark):
    distance = verified_distance(F.col("text"), F.lit("abcd"), 0.5)
    actual = collect_sorted_rows(
        documents(spark, ["abcd", None, "axd", "", "wxyz"]), "doc_id", distance
    )
    assert actual == list(enumerate([0, None, 2, None, None]))


def test_sparsely_connected_candidates_match_brute_force_components(spark):
    # Drafts exceed the distance threshold pairwise, but most are within it of their own revisions.
    drafts = [add_typos(generate_text(0, 80), 8, seed) for seed in range(24)]
    texts = [add_typos(draft, 4 * n, 100 + n) for draft in drafts for n in range(4)]
    items = list(zip(texts, EMBEDDING.walk(texts, REFILLS), map(segment_keys, texts)))

    def is_linked(first, second):
        is_candidate = (
            share_a_band(first[1], second[1]) or (first[2] == second[2]).any()
        )
        return is_candidate and edit_distance(first[0], second[0], 0.02) is not None

    actual = collect_sorted_rows(
        edit_distance_groups(documents(spark, texts), block_rows=8)
    )
    assert actual == list(enumerate(brute_force_components(items, is_linked)))


def test_buckets_are_merged_for_dense_clusters_but_not_chains(spark):
    cluster_df = spark.range(30 * 40).selectExpr(
        "id div 40 AS bucket", "id % 40 AS node", "0 largest"
    )
    chain_df = spark.range(200, 400).selectExpr("id div 2", "(id + 1) div 2", "100")
    members_df = _merge_buckets(
        cluster_df.union(chain_df).withColumn("component", F.col("node")), 8
    )
    sizes_df = members_df.groupBy("bucket", F.size("keys").alias("keys")).count()
    assert collect_sorted_rows(sizes_df, "keys", "count") == [(1, 2)] * 100 + [(30, 40)]


def test_groups_match_connected_components_of_verified_candidates(spark):
    duplicates = [
        add_typos(generate_text(seed, 300), n, n)
        for seed in range(3)
        for n in range(0, 12, 2)
    ]
    # A long common prefix causes band collisions, but each text is a near-duplicate only of its pair.
    paired_texts = [
        generate_text(9, 300) + generate_text(20 + n // 2, 14) + "!" * (n % 2)
        for n in range(24)
    ]
    texts = [*EDGE_CASE_TEXTS, *duplicates, *paired_texts, duplicates[1]]
    fingerprints = EMBEDDING.walk([text or "" for text in texts], REFILLS)

    def is_linked(i, j):
        pair = (texts[i] or "", texts[j] or "")
        return (
            share_a_band(fingerprints[i], fingerprints[j])
            and edit_distance(*pair, 0.02) is not None
        )

    expected = list(enumerate(brute_force_components(range(len(texts)), is_linked)))
    assert len({root for _, root in expected}) == len(EDGE_CASE_TEXTS) - 1 + 3 + 12
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, "a"), (None, "a")]), "node", "bands"
    )
    assert collect_sorted_rows(edit_distance_groups(docs_df, block_rows=4)) == [
        *expected,
        (None, 3),
        (None, 3),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(edit_distance_groups(documents(spark, []))) == []
