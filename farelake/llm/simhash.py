"""Near-duplicate groups by SimHash, searched with a byte-position index and a count filter.

Two 64-bit fingerprints that differ in at most ``k`` bits have at least ``8 - k`` equal bytes in
equal positions. An inverted index from (position, byte) to fingerprints tallies the shared bytes of
each pair, pairs that reach this minimum are retained, and their bit distance is verified.

One index over the corpus would have lists of a 256th of it. So it is sharded on a few leading
bytes, in such a way that every pair able to reach the minimum meets in some shard. No link is lost.
See Charikar, STOC 2002, and Li, Lu and Lu, ICDE 2008.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.llm.columns import bytes_or_empty
from farelake.llm.groups import find_local_roots, with_component_ids
from farelake.llm.tasks import make_batched_udf
from farelake.llm.tiles import assign_tiles
from farelake.runtime.workspace import materialize

FINGERPRINT_BYTES = 8
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535
KEYS_PER_SHARD = 16


def _simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def simhash(text_column: str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text as a bigint.

    A bit is set if it is set in over half the XXH64 hashes of the text's word shingles, with A-Z
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank
    text has fingerprint zero.
    """
    hash_batch = partial(_simhash_batch, shingle_words=shingle_words)
    return make_batched_udf(hash_batch, "bigint")(bytes_or_empty(text_column))


def count_shared_bytes(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]``, for ``i < j``, counts matching byte positions."""
    size = len(fingerprints)
    indices = np.arange(size)
    counts = np.zeros((size, size), np.uint8)
    for values in fingerprints.view(np.uint8).reshape(size, FINGERPRINT_BYTES).T:
        postings = np.argsort(values, kind="stable")
        list_ends = np.cumsum(np.bincount(values))[values[postings]]
        pair_counts = list_ends - indices - 1
        left = np.repeat(postings, pair_counts)
        right_offsets = np.arange(len(left)) + np.repeat(
            list_ends - np.cumsum(pair_counts), pair_counts
        )
        counts[left, postings[right_offsets]] += 1
    return counts


def _shard_ids(fingerprint: Column, n_shards: int, max_distance: int) -> Column:
    """Return one shard id per combination of ``key_size`` of a fingerprint's leading bytes.

    Near-duplicate fingerprints match in at least ``key_size`` of any ``max_distance + key_size`` bytes.
    """
    key_size = min(
        math.ceil(math.log(n_shards * KEYS_PER_SHARD, 256)),
        FINGERPRINT_BYTES - max_distance,
    )
    subsets = combinations(range(max_distance + key_size), key_size)
    masks = (
        bytes(255 * (pos in subset) for pos in range(FINGERPRINT_BYTES))
        for subset in subsets
    )
    return F.transform(
        F.array(
            *(F.lit(int.from_bytes(mask, "little", signed=True)) for mask in masks)
        ),
        lambda mask, mask_index: mask_index.cast("bigint") * n_shards
        + F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(n_shards)),
    )


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, shard_rows: int = 1024
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all near-duplicate fingerprints in ``node``.

    Each task reduces its matching pairs to a spanning forest. ``shard_rows`` controls task size
    and does not affect the connected components.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        hashes = tile["node"].to_numpy()
        candidates = np.flatnonzero(
            count_shared_bytes(hashes) >= FINGERPRINT_BYTES - max_distance
        )
        left, right = np.divmod(candidates, len(hashes))
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        roots = hashes[find_local_roots(len(hashes), left[is_match], right[is_match])]
        return pa.table(
            {"source": hashes[roots != hashes], "target": roots[roots != hashes]}
        )

    distinct_nodes = materialize(nodes.select("node").distinct())
    n_shards = distinct_nodes.count() // shard_rows + 1
    buckets = _shard_ids(F.col("node"), n_shards, max_distance)
    return (
        assign_tiles(
            distinct_nodes.withColumn("bucket", F.explode(buckets)), shard_rows
        )
        .groupBy("bucket", "tile")
        .applyInArrow(find_tile_edges, "source bigint, target bigint")
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, hex ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is labelled with its smallest id. Ids can be of any orderable Spark type.

    Null and empty texts have fingerprint zero and are matched normally. Texts are not truncated.
    Duplicate rows and null ids are preserved; ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored. Empty input returns an empty result.
    """
    fingerprint = simhash(text_column, shingle_words)
    members = materialize(
        docs.select(column(id_column).alias("id"), fingerprint.alias("node"))
    )
    return with_component_ids(
        members, find_fingerprint_edges(members, max_distance)
    ).select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        "component_id",
    )
