"""Near-duplicate grouping by edit distance: LSH banding of fingerprints, then exact verification.

Texts that share a band key form a bucket. Each text is first verified against its bucket's pivot,
which connects a cluster of near-duplicates in linear time. Buckets that still contain multiple
components are then merged and searched in bounded tiles, so every candidate pair that could change
a group is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.llm.columns import text_or_empty
from farelake.llm.edit_distance import (
    DISTANCE_EXCEEDED,
    EditDistanceVerifier,
    verified_distance,
)
from farelake.llm.edit_embedding import EditEmbedding
from farelake.llm.edit_segments import segment_bands
from farelake.llm.groups import find_local_roots, with_component_ids
from farelake.llm.tiles import assign_tiles_with_blocks
from farelake.operators.components import connected_components
from farelake.operators.joins import lookup_join
from farelake.runtime.session import get_shuffle_partitions
from farelake.runtime.workspace import materialize

MAX_EDIT_SHARE = 0.02


def _shared_postings(contents: DataFrame) -> DataFrame:
    """Return the postings of buckets with two or more nodes, with the minimum node as ``pivot``."""
    postings = contents.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return materialize(
        lookup_join(
            postings, materialize(shared_buckets.drop("members")), ["bucket"], "node"
        )
    )


def _verify_pivot_edges(
    postings: DataFrame, texts: DataFrame, max_share: float
) -> DataFrame:
    pairs = materialize(
        postings.select("node", "pivot").filter("node != pivot").distinct()
    )
    pivots = texts.select(
        F.col("node").alias("pivot"), F.col("text").alias("pivot_text")
    )
    return (
        lookup_join(pairs, pivots, ["pivot"], "node")
        .join(texts, "node")
        .filter(
            verified_distance(F.col("text"), F.col("pivot_text"), max_share).isNotNull()
        )
        .select(F.col("node").alias("source"), F.col("pivot").alias("target"))
    )


def _unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of multi-component buckets, with each bucket's ``largest`` component.

    Pivots are excluded because they have already been verified against their whole bucket.
    """
    non_pivots = postings.filter("node != pivot").drop("pivot")
    labelled = lookup_join(non_pivots, components, ["node"], "bucket", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    largest = F.max(F.struct("count", "component"))["component"]
    unresolved = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest.alias("largest"), F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    return materialize(
        lookup_join(
            labelled, materialize(unresolved.drop("components")), ["bucket"], "node"
        )
    )


def _merge_buckets(postings: DataFrame, block_rows: int) -> DataFrame:
    """Merge buckets with the same ``largest`` component when that reduces the tiled row count.

    A cluster of similar texts fills a bucket in nearly every band, so merging searches it once
    instead of once per band. Each member of a new ``bucket`` lists its original buckets in ``keys``.
    """

    def estimate_tile_rows(sizes: DataFrame, output_column: str) -> DataFrame:
        copies = F.greatest(F.ceil(F.col("count") / block_rows) - 1, F.lit(1))
        return sizes.groupBy("largest").agg(
            F.sum(F.col("count") * copies).alias(output_column)
        )

    unmerged_cost = estimate_tile_rows(
        postings.groupBy("largest", "bucket").count(), "apart"
    )
    members = postings.select("largest", "node").distinct()
    merged_cost = estimate_tile_rows(members.groupBy("largest").count(), "pooled")
    to_merge = unmerged_cost.join(merged_cost, "largest").filter("pooled < apart")
    merged_ids = materialize(
        to_merge.select("largest", F.xxhash64("largest").alias("pool"))
    )
    return materialize(
        lookup_join(
            postings.withColumnRenamed("bucket", "key"),
            merged_ids,
            ["largest"],
            "node",
            "left",
        )
        .groupBy(
            F.coalesce("pool", "key").alias("bucket"), "node", "component", "largest"
        )
        .agg(F.collect_list("key").alias("keys"))
    )


def _tile_candidate_pairs(tile: pa.Table, components: np.ndarray) -> np.ndarray:
    """Return the candidate pairs that only this tile verifies, as a 2 x N array of row indices."""
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    is_tile_key = np.isin(bands, tile["keys"].combine_chunks().flatten().to_numpy())
    blocks = tile["block"].to_numpy()
    is_first_tile = tile["is_first_tile"].to_numpy()
    is_new_pair = (blocks[:, None] != blocks) | is_first_tile
    pairs = np.array(
        np.nonzero(np.tril(is_new_pair & (components[:, None] != components)))
    )
    # A pair that matches in several bands is verified only in the first matching band.
    band_matches = (bands[:, None] == bands)[pairs[0], pairs[1]]
    return pairs[
        :, band_matches.any(axis=1) & is_tile_key[pairs[0], band_matches.argmax(axis=1)]
    ]


def _verify_tile_edges(tile: pa.Table, max_share: float) -> pa.Table:
    """Return edges that give a tile's components the same connectivity as all its verified pairs."""
    encoded = tile["component"].combine_chunks().dictionary_encode()
    component_ids = encoded.dictionary
    components = encoded.indices.to_numpy()
    roots = np.arange(len(component_ids))
    pairs = _tile_candidate_pairs(tile, components)
    if pairs.size:
        verifier = EditDistanceVerifier(tile["text"].to_pylist(), max_share)
        batch_size = 2 * len(tile)
        pairs = pairs[:, verifier.may_be_close(*pairs)]
        # A few random pairs are enough to connect a dense cluster, so the rest can be skipped.
        pairs = np.random.default_rng(0).permutation(pairs, axis=1)
        while pairs.size:
            batch, pairs = np.split(pairs, [batch_size], axis=1)
            matches = batch[:, verifier.distances(*batch) != DISTANCE_EXCEEDED]
            roots = find_local_roots(len(roots), *roots[components[matches]])[roots]
            pairs = pairs[:, np.not_equal(*roots[components[pairs]])]
            batch_size = 16 * batch_size
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        [component_ids.take(non_roots), component_ids.take(roots[non_roots])],
        ["source", "target"],
    )


def _verify_remaining_edges(
    postings: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    max_share: float,
    block_rows: int,
) -> DataFrame:
    """Return verified edges between distinct ``components`` that share a bucket."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_edges(tile, max_share)

    members = _merge_buckets(_unresolved_postings(postings, components), block_rows)
    return (
        assign_tiles_with_blocks(
            members, block_rows, settled=F.col("component") == F.col("largest")
        )
        .join(texts, "node")
        .drop("node", "largest")
        # Similar texts compress so well that shuffle size is a poor estimate of compute cost.
        .repartition(get_shuffle_partitions(texts.sparkSession), "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(verify_tile, "source binary, target binary")
    )


def edit_distance_groups(
    docs: DataFrame,
    max_edit_share: float = MAX_EDIT_SHARE,
    embedding: EditEmbedding = EditEmbedding(),
    block_rows: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and ``component_id``, the minimum id in its connected component.

    Two texts are connected if they share a fingerprint or segment band and their edit distance is
    at most ``max_edit_share`` of the longer text's length. Every edge is verified exactly. At a 2%
    edit rate, about 99% of pairs share a band regardless of length; recall drops at higher rates.
    ``block_rows`` controls the work per task and does not affect the result.

    Null text is treated as empty, identical texts always share a group, and long texts are not
    truncated. Duplicate rows are preserved. Null ids are kept, but ``component_id`` is null only if
    the component has no other id. Other columns are ignored. Empty input gives an empty result.
    """
    text = F.make_valid_utf8(text_or_empty(text_column))
    keyed_docs = docs.select(column(id_column).alias("id"), text.alias("text"))
    keyed_docs = keyed_docs.withColumn("node", F.unhex(F.sha2("text", 256)))
    walks = embedding.fingerprint(F.col("text")).alias("walks")
    segments = segment_bands(F.col("text"), embedding.seed).alias("segments")
    members = materialize(keyed_docs.select("id", "node", walks, segments))
    bands = F.concat(embedding.bands(F.col("walks")), "segments")
    contents = materialize(
        members.drop("id").distinct().select("node", bands.alias("bands"))
    )

    postings = _shared_postings(contents)
    candidates = materialize(contents.join(postings, "node", "semi"))
    candidate_docs = lookup_join(
        keyed_docs, candidates.select("node"), ["node"], "id", "semi"
    )
    texts = materialize(
        candidate_docs.drop("id").dropDuplicates(["node"]).join(candidates, "node")
    )

    components = materialize(
        connected_components(
            materialize(_verify_pivot_edges(postings, texts, max_edit_share))
        )
    )
    remaining_edges = _verify_remaining_edges(
        postings, texts, components, max_edit_share, block_rows
    )
    groups = with_component_ids(
        members.select("id", "node"), remaining_edges.union(components)
    )
    return groups.select(F.col("id").alias(id_column), "component_id")
