"""Locality-sensitive fingerprints for edit distance, based on the CGK embedding.

A random walk scans a text from the start. Each step emits the current character, and a random bit
that depends only on the step and that character decides whether the cursor advances. Walks over
identical text stay aligned, and after an edit they diverge until they resynchronise. This maps edit
distance to Hamming distance (Chakraborty, Goldenberg and Koucky, STOC 2016; Zhang and Zhang,
KDD 2017).

A fingerprint samples steps from several walks. Each byte is a reservoir sample of one step. All
texts share the same random draws, so fingerprints cover texts of any length and remain comparable
byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_length
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.tasks import to_code_points

CHARACTERS_PER_BATCH = 3 << 20
STEPS_PER_BATCH = 128
# Twice the expected walk length for the longest string that Spark supports.
MAX_WALK_LENGTH = 1 << 33

# Maps a step to the (reservoir index, hash key) pairs of the reservoirs it updates.
Refills = dict[int, list[tuple[int, int]]]


@dataclass(frozen=True)
class EditEmbedding:
    """A CGK embedding with shared random walks and LSH bands sampled from each walk.

    Fingerprints are only comparable when computed with identical settings.
    """

    walks: int = 8
    bands_per_walk: int = 4
    band_bytes: int = 8
    seed: int = 0

    @property
    def size(self) -> int:
        """The fingerprint size in bytes."""
        return self.walks * self.bands_per_walk * self.band_bytes

    def refills(self) -> Refills:
        """Build the reservoir sampling schedule.

        Step ``n`` replaces each reservoir's sample with probability ``1 / (n + 1)``.
        """
        rng = np.random.PCG64([self.seed, 1])
        schedule = defaultdict(list)
        for reservoir in range(self.size):
            step = 0
            while step < MAX_WALK_LENGTH:
                draw, key = divmod(rng.random_raw(), 1 << 32)
                schedule[step].append((reservoir, key | 1))
                step = ((step + 1) << 32) // (draw + 1)
        return dict(schedule)

    def walk(self, texts: Sequence[str], schedule: Refills) -> np.ndarray:
        """Return one row of fingerprint bytes per text, vectorised across all walks and texts."""
        lengths = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        symbols = to_code_points("\0".join([*texts, ""])) + 1
        # Cursors advance by the top bit of symbol * multiplier, so a zero sentinel stops the walk.
        symbols[ends] = 0
        rng = np.random.PCG64([self.seed, 0])
        bytes_per_walk = self.size // self.walks
        samples = np.zeros((self.size, len(texts)), np.uint8)
        active = np.arange(len(texts))
        cursors = np.tile(ends - lengths, (self.walks, 1))
        top_bit = np.uint32(31)
        for start_step in count(0, STEPS_PER_BATCH):
            multipliers = rng.random_raw((STEPS_PER_BATCH, self.walks, 1)).astype(
                np.uint32
            )
            for step, multiplier in enumerate(multipliers, start_step):
                current = symbols.take(cursors)
                for reservoir, key in schedule.get(step, ()):
                    emitted = current[reservoir // bytes_per_walk]
                    in_text = emitted > 0
                    samples[reservoir, active[in_text]] = (
                        emitted[in_text] * np.uint32(key)
                    ) >> 24
                current *= multiplier
                current >>= top_bit
                cursors += current
            unfinished = symbols.take(cursors).any(axis=0)
            if not unfinished.any():
                return samples.T
            active = active[unfinished]
            cursors = cursors.compress(unfinished, axis=1)

    def _fingerprints(self, texts: pa.Array, schedule: Refills) -> pa.Array:
        """Fingerprint texts batched by length, since a batch runs until its longest text ends."""
        lengths = binary_length(texts).fill_null(0).to_numpy()
        order = np.argsort(-lengths)
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths[order]) // CHARACTERS_PER_BATCH))
            + 1
        )
        result = np.empty((len(texts), self.size), np.uint8)
        for batch in np.split(order, boundaries):
            encoded = texts.take(batch).cast(pa.binary()).fill_null(b"").to_pylist()
            result[batch] = self.walk(
                [text.decode(errors="replace") for text in encoded], schedule
            )
        return pa.array([row.tobytes() for row in result], pa.binary())

    def fingerprint(self, text: Column) -> Column:
        """Compute a binary fingerprint of each full text. Null or empty texts yield all zeros."""
        schedule = self.refills()

        def fingerprints(texts: pa.Array) -> pa.Array:
            return self._fingerprints(texts, schedule)

        return F.arrow_udf(fingerprints, "binary")(text)

    def bands(self, fingerprint: Column) -> Column:
        """Return a fingerprint's LSH band keys. Texts sharing a key are verification candidates."""
        starts = range(1, self.size + 1, self.band_bytes)
        return F.array(
            *(
                F.xxhash64(F.lit(i), F.substring(fingerprint, i, self.band_bytes))
                for i in starts
            )
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the Hamming similarity of two fingerprints, as the fraction of matching bytes.

        Identical texts score 1, and unrelated texts score about 0.06 by chance.
        """

        def matches_at(position: Column) -> Column:
            return F.substring(first, position, 1) == F.substring(second, position, 1)

        return (
            F.size(F.filter(F.sequence(F.lit(1), F.lit(self.size)), matches_at))
            / self.size
        )
