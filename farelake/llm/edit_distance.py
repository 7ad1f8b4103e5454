"""Exact edit distance up to a limit, for verifying candidate pairs of long texts.

Spark's ``levenshtein`` scales with the product of the text lengths. The diagonal algorithm
(Ukkonen, 1985) scales with the square of the distance, which is small for near-duplicates. Pairs
are batched because one step of a single pair is too little work to vectorise efficiently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.tasks import to_code_points, iter_slices

CELLS_PER_BATCH = 1 << 20
DIAGONALS_PER_BATCH = 1 << 16
MAX_EXTENSION_LENGTH = 1 << 12
BIGRAM_BITS = 10
# End-of-text markers outside the Unicode range, one per side, so they never match anything.
END_SENTINELS = np.array([0x110000, 0x110001], np.uint32)
DISTANCE_EXCEEDED = -1


def _extend_matches(
    left: np.ndarray, right: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> None:
    """Advance each ``left_pos`` in place past the characters matching ``right`` at ``right_pos``.

    Row ``n`` of ``left`` and ``right`` is a view of the characters starting at offset ``n``.
    """
    active = np.flatnonzero(
        left[:, 0].take(left_pos, mode="clip")
        == right[:, 0].take(right_pos, mode="clip")
    )
    left_pos[active] += 1
    # Most matches are coincidental and end here, before the more expensive window comparison.
    active = active[
        left[:, 0].take(left_pos[active]) == right[:, 1].take(right_pos[active])
    ]
    match_length, width = 1, 32
    while len(active):
        is_equal = (
            left[left_pos[active], :width]
            == right[right_pos[active] + match_length, :width]
        )
        first_mismatch = is_equal.argmin(axis=1)
        is_full_match = is_equal[:, 0] & (first_mismatch == 0)
        left_pos[active] += np.where(is_full_match, width, first_mismatch)
        active = active[is_full_match]
        match_length = match_length + width
        width = min(
            8 * width, MAX_EXTENSION_LENGTH, CELLS_PER_BATCH // (len(active) + 1) + 1
        )


class EditDistanceVerifier:
    """Computes edit distances up to ``max_ratio`` times the length of each pair's longer text.

    Pairs are specified as two arrays of indices into ``texts``.
    """

    def __init__(self, texts: Sequence[str], max_ratio: float) -> None:
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.limits = (max_ratio * self.lengths).astype(np.int64)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self.ends - self.lengths
        buffers = np.tile(
            to_code_points("\0".join([*texts, "\0" * MAX_EXTENSION_LENGTH])), (2, 1)
        )
        buffers[:, self.ends] = END_SENTINELS[:, None]
        self.left, self.right = sliding_window_view(
            buffers, MAX_EXTENSION_LENGTH, axis=1
        )

    def _bigram_counts(self) -> np.ndarray:
        """Return a histogram of hashed character bigrams for each text."""
        counts = np.empty((len(self.ends), 1 << BIGRAM_BITS), np.int32)
        for row, start, end in zip(counts, self.starts, self.ends):
            symbols = self.left[start : end + 1, 0]
            hashes = (symbols[:-1] * np.uint32(0x85EBCA6B) + symbols[1:]) * np.uint32(
                0x9E3779B1
            )
            row[:] = np.bincount(hashes >> 32 - BIGRAM_BITS, minlength=len(row))
        return counts

    def may_be_close(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Apply a cheap bigram prefilter that never rejects a pair within its distance limit.

        Each edit removes at most two bigrams and adds at most two (Ukkonen, 1992).
        """
        counts = self._bigram_counts()
        counts -= counts.min(axis=0, initial=np.iinfo(counts.dtype).max)
        counts = counts.compress(counts.any(axis=0), axis=1)
        counts = counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))
        # Length difference plus all unmatched bigrams is twice the longer text's unmatched bigrams.
        diffs = np.abs(self.lengths[first] - self.lengths[second])
        batch_size = CELLS_PER_BATCH >> BIGRAM_BITS
        for start in range(0, len(first), batch_size):
            batch = slice(start, start + batch_size)
            diffs[batch] += np.abs(counts[first[batch]] - counts[second[batch]]).sum(
                axis=1
            )
        return diffs <= 4 * np.maximum(self.limits[first], self.limits[second])

    def distances(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return Levenshtein distances in code points, or ``DISTANCE_EXCEEDED`` above the limit."""
        length_diffs = self.lengths[second] - self.lengths[first]
        shorter, longer = np.where(length_diffs < 0, [second, first], [first, second])
        length_diffs = np.abs(length_diffs)
        limits = self.limits[longer]
        distances = np.full(len(length_diffs), DISTANCE_EXCEEDED)
        pending = np.lexsort([length_diffs, -limits])
        pending = pending[length_diffs[pending] <= limits[pending]]
        while len(pending):
            batch, pending = np.split(
                pending, [DIAGONALS_PER_BATCH // (limits[pending[0]] + 1) + 1]
            )
            distances[batch] = self._follow_diagonals(shorter[batch], longer[batch])
        return distances

    def _follow_diagonals(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Run Ukkonen's diagonal algorithm on a batch of pairs.

        ``frontier`` holds the furthest positions reached, with one row per diagonal starting at
        ``min_diag`` and one column per unresolved pair.
        """
        distances, pairs = np.full(len(shorter), DISTANCE_EXCEEDED), np.arange(
            len(shorter)
        )
        targets, limits = (
            self.lengths[longer] - self.lengths[shorter],
            self.limits[longer],
        )
        shifts, ends = self.starts[longer] - self.starts[shorter], self.ends[shorter]
        frontier, min_diag, edits = self.starts[shorter][None], 0, 0
        while True:
            offsets = shifts + np.arange(min_diag, min_diag + len(frontier))[:, None]
            right_pos = np.minimum(
                np.minimum(frontier, ends) + offsets, ends + shifts + targets
            ).ravel()
            frontier = right_pos - offsets.ravel()
            _extend_matches(self.left, self.right, frontier, right_pos)
            target_pos = frontier.take(
                (targets - min_diag) * len(pairs) + np.arange(len(pairs)), mode="clip"
            )
            finished = (targets <= edits) & (target_pos == ends)
            distances[pairs[finished]] = edits
            frontier, active = frontier.reshape(offsets.shape), ~finished & (
                edits < limits
            )
            if not active.all():
                if not active.any():
                    return distances
                frontier, pairs, targets, limits, shifts, ends = (
                    x.compress(active, -1)
                    for x in (frontier, pairs, targets, limits, shifts, ends)
                )
            prev = np.full((len(frontier) + 4, len(pairs)), -2)
            prev[2:-2] = frontier
            min_diag, edits = min_diag - 1, edits + 1
            # Prune diagonals from which no pair can reach its target diagonal within its limit.
            pruned = max((targets - limits).min() + edits - min_diag, 0)
            prev = prev[pruned : (targets + limits).max() - edits - min_diag + 3]
            frontier, min_diag = (
                np.maximum(prev[:-2], np.maximum(prev[1:-1], prev[2:]) + 1),
                min_diag + pruned,
            )


def edit_distance(first: str, second: str, max_ratio: float) -> int | None:
    """Return the Levenshtein distance in code points.

    Return None if it exceeds ``max_ratio`` times the length of the longer text.
    """
    (distance,) = EditDistanceVerifier([first, second], max_ratio).distances(
        np.array([0]), np.array([1])
    )
    return None if distance == DISTANCE_EXCEEDED else int(distance)


def verified_distance(first: Column, second: Column, max_ratio: float) -> Column:
    """Compute :func:`edit_distance` for two text columns, returning null if either is null."""

    def verify_batch(pairs: pa.RecordBatch) -> pa.Array:
        left, right = pairs.to_pydict().values()
        non_null_rows = np.flatnonzero([None not in pair for pair in zip(left, right)])
        verifier = EditDistanceVerifier(
            [text or "" for text in left + right], max_ratio
        )
        results = np.full(len(pairs), DISTANCE_EXCEEDED)
        results[non_null_rows] = verifier.distances(
            non_null_rows, non_null_rows + len(pairs)
        )
        return pa.array(results, pa.int64(), mask=results == DISTANCE_EXCEEDED)

    def distances(left: pa.Array, right: pa.Array) -> pa.Array:
        batches = iter_slices(pa.record_batch([left, right], ["left", "right"]))
        return pa.chunked_array(map(verify_batch, batches), pa.int64()).combine_chunks()

    return F.arrow_udf(distances, "bigint")(
        F.make_valid_utf8(first), F.make_valid_utf8(second)
    )
