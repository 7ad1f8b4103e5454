"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search keeps only the boundaries where an incomplete piece could start, so its window is bounded
by the longest piece. Once the backpointer paths of all these boundaries converge, later text cannot
change the pieces before the convergence point, and they are committed.

A unigram model selects the path with the highest total score. BPE scores are merge priorities, so
maximizing their sum would not reproduce the model's tokenization. However, a sequence is a valid BPE
tokenization if and only if every adjacent pair, tokenized in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). Restricted to those transitions, the same search finds the BPE
pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from math import inf
from sys import intern

# The best path to a boundary: position, score, last piece, and backpointer to the previous boundary.
Boundary = list
POSITION, SCORE, PIECE, BACK = range(4)
# Boundaries where an incomplete piece could start, oldest first, each with the text read since.
Window = list[tuple[str, Boundary]]
MAX_CACHED_PAIRS = 1 << 19


def _empty_window() -> Window:
    return [("", [0, 0.0, "", None])]


class StreamingViterbi:
    """Segment text using piece ``scores``, treated as BPE merge priorities if ``merges`` is true."""

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self.scores = scores
        self.merges = merges
        self.prefixes = {piece[:end] for piece in scores for end in range(len(piece))}
        self.unknown_score = min(scores.values(), default=0.0) - 10
        self.histories: dict[str, list[tuple[str, str, float]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first part, last part and merge score before each BPE merge within a piece."""
        if piece not in self.histories:
            parts, history = list(piece), []
            while not history or history[-1][2] > -inf:
                scores = [
                    self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])
                ] or [-inf]
                merge_idx = scores.index(max(scores))
                history.append((parts[0], parts[-1], scores[merge_idx]))
                parts[merge_idx : merge_idx + 2] = [
                    "".join(parts[merge_idx : merge_idx + 2])
                ]
            self.histories[piece] = history
        return self.histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE splits ``left + right`` into the same two pieces, merging leftmost on ties."""
        right_history = self._history(right)
        if right_history[-1][0] != right or not left:
            return right_history[-1][0] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            cross_score = self.scores.get(last + first, -inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _best_arrival(self, window: Window, position: int) -> Boundary:
        """Return the best path to ``position`` whose last piece starts at a boundary in the window."""
        best = None
        for piece, start in window:
            if piece not in self.scores and len(piece) > 1:
                continue
            if self.merges:
                pair = (intern(start[PIECE]), intern(piece))
                if pair not in self.apart:
                    if len(self.apart) >= MAX_CACHED_PAIRS:
                        self.apart.clear()
                    self.apart[pair] = self._stay_apart(*pair)
                if self.apart[pair]:
                    return [position, 0.0, piece, start]
                continue
            score = start[SCORE] + self.scores.get(piece, self.unknown_score)
            if best is None or score > best[SCORE]:
                best = [position, score, piece, start]
        return best

    @staticmethod
    def _commit(window: Window) -> list[str]:
        """Remove and return the pieces before the last boundary shared by all paths."""
        ancestor = window[0][1]
        for _, other in window:
            while other is not ancestor:
                if other[POSITION] > ancestor[POSITION]:
                    other = other[BACK]
                else:
                    ancestor = ancestor[BACK]
        pieces, boundary = [], ancestor
        while boundary[BACK]:
            pieces.append(boundary[PIECE])
            boundary = boundary[BACK]
        ancestor[BACK] = None
        return pieces[::-1]

    def _advance(self, window: Window, character: str) -> Window:
        extended = [(text + character, start) for text, start in window]
        boundary = self._best_arrival(extended, window[-1][1][POSITION] + 1)
        return [entry for entry in extended if entry[0] in self.prefixes] + [
            ("", boundary)
        ]

    def certain(self, prefix: str) -> list[str]:
        """Return the leading pieces shared by all texts that start with ``prefix``."""
        return self._commit(reduce(self._advance, prefix, _empty_window()))

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they are committed. Each unknown character becomes its own piece."""
        window = _empty_window()
        committed_chars = 0
        next_check = 0
        for position, character in enumerate(characters):
            window = self._advance(window, character)
            if position >= next_check:
                for piece in self._commit(window):
                    committed_chars += len(piece)
                    yield piece
                # Paths may not converge during a long run of one character, so back off the checks.
                next_check = position + (position - committed_chars) // 32
        yield from self._commit(window[-1:])
