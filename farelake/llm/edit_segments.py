"""LSH band keys built from short segments, for finding near-duplicates of any length.

Walks over a whole text take increasingly long to realign after an edit, so long near-duplicates
rarely share a fingerprint band. Segments are anchored by content instead: each is hashed from its
characters and its occurrence index among identical segments, and the signature takes the first hash
at or after each fixed boundary in the hash space.

An edit changes at most ``SEGMENT_LENGTH`` segments, regardless of position. At a 2% edit rate, two
texts therefore select the same segment at a boundary with probability at least 0.76 / 1.24, and
share at least one band about 99% of the time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.tasks import to_code_points

SEGMENT_LENGTH = 12
BANDS = 32
SEGMENTS_PER_BAND = 4
SIGNATURE_SIZE = BANDS * SEGMENTS_PER_BAND
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def segment_keys(text: str, seed: int = 0) -> np.ndarray:
    """Return one key per band. Segments start at every character and wrap around the end."""
    code_points = to_code_points(text or "\0")
    length = len(code_points)
    padded = np.concatenate(
        [code_points, np.resize(code_points[:SEGMENT_LENGTH], SEGMENT_LENGTH)]
    )
    segments = np.full(length, seed, np.uint64)
    for offset in range(SEGMENT_LENGTH):
        segments *= MULTIPLIER
        segments += padded[offset : offset + length]
    segments.sort()
    occurrence_indices = (np.arange(length) - segments.searchsorted(segments)).astype(
        np.uint64
    )
    hashes = np.sort(_mix64(_mix64(segments) + occurrence_indices))
    boundaries = np.arange(SIGNATURE_SIZE, dtype=np.uint64) * np.uint64(
        2**64 // SIGNATURE_SIZE
    )
    keys = np.arange(BANDS, dtype=np.uint64)
    for signature_row in hashes.take(
        hashes.searchsorted(boundaries), mode="wrap"
    ).reshape(-1, BANDS):
        keys = keys * MULTIPLIER + signature_row
    return keys.view(np.int64)


def segment_bands(text: Column, seed: int = 0) -> Column:
    """Apply :func:`segment_keys` to a text column, treating null as empty."""

    def compute_bands(texts: pa.Array) -> pa.Array:
        band_keys = [segment_keys(value.as_py() or "", seed) for value in texts]
        return pa.array(band_keys, pa.list_(pa.int64()))

    return F.arrow_udf(compute_bands, "array<bigint>")(F.make_valid_utf8(text))
