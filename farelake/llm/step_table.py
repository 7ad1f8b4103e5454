"""Vectorized streaming Viterbi search backed by a cached state transition table.

After a commit, the search state depends only on the pending text. Each transition from (pending
text, character) to (committed ids, new pending text) is therefore computed once and cached in flat
arrays. All words in a batch then advance together, with one lookup per character.
"""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from farelake.llm.piece_model import PieceModel
from farelake.llm.viterbi import StreamingViterbi

END_OF_WORD = sys.maxunicode + 1
ALPHABET_SIZE = END_OF_WORD + 1
# Outside these limits, encoding falls back to the uncached search, which gives the same result.
MAX_STEPS = 1 << 19
MAX_PENDING = 40
MIN_WORDS = 64


def concat_selected_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Select ``lists`` by ``indices`` and concatenate those between consecutive ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


class _IdMap(dict):
    """Assigns each key a sequential id on first lookup; ``known`` lists the keys in id order."""

    def __init__(self) -> None:
        super().__init__()
        self.known: list = []

    def __missing__(self, key: Hashable) -> int:
        self.known.append(key)
        return self.setdefault(key, len(self))


class StepTable:
    """Encodes words using cached transitions, resetting the cache when it reaches ``max_steps``."""

    def __init__(self, model: PieceModel, max_steps: int = MAX_STEPS) -> None:
        self.model, self.max_steps = model, max_steps
        self.search = StreamingViterbi(model.scores, model.merges)
        self._forget()

    def _forget(self) -> None:
        self.states, self.commits = _IdMap(), _IdMap()
        # Keys are sorted and end with a sentinel. Each transition packs its commit id, next state
        # and continue flag into one integer, since inserting three-column rows is much slower.
        self.keys, self.steps = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int64
        )

    def _ids(self, pieces: Iterable[str]) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.model.ids_of, pieces)))

    def _search_step(self, key: int) -> int:
        state, symbol = divmod(key, ALPHABET_SIZE)
        is_last = symbol == END_OF_WORD
        text = self.states.known[state] + ("" if is_last else chr(symbol))
        pieces = (
            list(self.search.segment(text)) if is_last else self.search.certain(text)
        )
        pending = text[sum(map(len, pieces)) :]
        can_continue = not is_last and len(pending) < MAX_PENDING
        return (
            self.commits[self._ids(pieces)] << 32
            | self.states[pending] << 1
            | can_continue
        )

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's commit id, next state and continue flag, computing any cache misses."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = self.keys.searchsorted(unique_keys)
        if (is_new := self.keys[positions] != unique_keys).any():
            new_transitions = [
                self._search_step(key) for key in unique_keys[is_new].tolist()
            ]
            self.steps = np.insert(self.steps, positions[is_new], new_transitions)
            self.keys = np.insert(self.keys, positions[is_new], unique_keys[is_new])
            positions = self.keys.searchsorted(unique_keys)
        transitions = self.steps[positions][inverse]
        return (
            transitions >> 32,
            (transitions & 0xFFFFFFFF) >> 1,
            (transitions & 1) == 1,
        )

    def encode(self, code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each word, delimited in ``code_points`` by ``offsets``."""
        if len(self.keys) > self.max_steps:
            self._forget()
        symbols = np.insert(code_points, offsets[1:], END_OF_WORD)
        bounds = offsets + np.arange(len(offsets))
        cursors, ends = bounds[:-1].copy(), bounds[1:] - 1
        commit_ids = np.full(len(symbols), self.commits[()], np.int32)
        states = np.full(len(ends), self.states[""], np.int64)

        active_words = np.arange(len(ends))
        while len(active_words) >= MIN_WORDS and len(self.keys) <= self.max_steps:
            positions = cursors[active_words]
            keys = states[active_words] * ALPHABET_SIZE + symbols[positions]
            commit_ids[positions], states[active_words], can_continue = self._look_up(
                keys
            )
            cursors[active_words] = positions + 1
            active_words = active_words[can_continue]

        commits = list(self.commits)
        for word in np.flatnonzero(cursors <= ends):
            pending = self.states.known[states[word]]
            unread = symbols[cursors[word] : ends[word]]
            commit_ids[cursors[word]] = len(commits)
            commits.append(
                self._ids(self.search.segment(chain(pending, map(chr, unread))))
            )
        return concat_selected_lists(
            pa.array(commits, pa.list_(pa.int32())), commit_ids, bounds
        )
