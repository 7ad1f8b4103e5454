"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a byte
embedding, a convolution, max pooling and a hidden layer. The hidden activations are then mean- and
max-pooled across chunks to produce one probability per text.

The filters are too narrow to detect repeated words, so a byte that starts a repeat of recent text
gets a separate embedding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.descent import Weights, optimise_adam

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
# This byte never occurs in UTF-8.
PADDING = b"\xff"
# An 8-byte sequence is a repeat if it also starts at most this many bytes earlier.
REPEAT_LOOKBACK = 32
VOCAB_SIZE = 2 * 256
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 5, 32, 32
CHUNKS_PER_BATCH = 32
# Training batches mix full texts with random excerpts, which are cheaper and reduce overfitting.
BATCH_TEXTS, BATCH_EXCERPTS = 8, 40


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the chunk count for each text.

    The last chunk is aligned to the end of its text. Texts shorter than one chunk are padded.
    """
    padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    counts = 1 - (CHUNK_BYTES - lengths) // stride
    text_ids = np.repeat(np.arange(len(texts)), counts)
    chunk_indices = np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
    offsets = np.minimum(chunk_indices * stride, lengths[text_ids] - CHUNK_BYTES)
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[(np.cumsum(lengths) - lengths)[text_ids] + offsets], counts


def encode_with_repeat_flags(chunks: np.ndarray) -> np.ndarray:
    """Encode chunks as token IDs: the byte value, plus 256 where a repeat starts."""
    ngrams = np.ascontiguousarray(
        sliding_window_view(chunks, 8, axis=1).view(np.uint64)[..., 0].T
    )
    is_repeat = np.zeros((CHUNK_BYTES, len(chunks)), bool)
    for lag in range(1, REPEAT_LOOKBACK + 1):
        is_repeat[lag : len(ngrams)] |= ngrams[lag:] == ngrams[:-lag]
    return chunks + np.uint16(256) * is_repeat.T


@dataclass(frozen=True)
class _ForwardPass:
    """Per-chunk and per-text results of a forward pass, cached for backpropagation."""

    symbols: np.ndarray
    counts: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with about 6,500 ``weights``, which can be saved with ``numpy.savez``."""

    weights: Weights

    @classmethod
    def untrained(cls, prior: float = 0.5, seed: int = 0) -> ByteNetwork:
        """Return a randomly initialised network that predicts ``prior`` for every text."""
        normal = np.random.default_rng(seed).normal
        weights = {
            "embedding": normal(0, 0.2, (VOCAB_SIZE, EMBEDDING)),
            "filters": normal(
                0, (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH, EMBEDDING)
            ),
            "filter_bias": np.full(FILTERS, -0.4),
            "hidden": normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(2 * HIDDEN),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int = 0
    ) -> ByteNetwork:
        """Train a network. If either class is missing, it predicts the smoothed label mean."""
        targets = np.array(labels, np.float32)
        network = cls.untrained((targets.sum() + 1) / (len(targets) + 2), seed)
        rng = np.random.default_rng(seed)

        def sample_excerpt(text: bytes) -> bytes:
            length = int(CHUNK_BYTES * 4 ** rng.uniform(-2, 1))
            start = rng.integers(max(1, len(text) - length + 1))
            return text[start : start + length]

        def compute_batch_gradient() -> Weights:
            batch_indices = rng.integers(len(texts), size=BATCH_TEXTS + BATCH_EXCERPTS)
            batch = [texts[index] for index in batch_indices]
            batch[BATCH_TEXTS:] = map(sample_excerpt, batch[BATCH_TEXTS:])
            return network.gradient(batch, targets[batch_indices])

        if 0 < targets.sum() < len(targets):
            optimise_adam(
                network.weights, compute_batch_gradient, steps, rate=0.01, decay=0.1
            )
        return network

    def _convolve(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's token IDs and the position and value of each filter's maximum."""
        tokens = encode_with_repeat_flags(chunks)
        filters = self.weights["filters"].reshape(FILTERS, -1)
        embedded = (
            self.weights["embedding"].take(tokens, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        responses = filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)
        peaks = responses.argmax(axis=2)
        return tokens, peaks, np.take_along_axis(responses, peaks[..., None], 2)[..., 0]

    def _forward(self, texts: Sequence[bytes]) -> _ForwardPass:
        weights = self.weights
        chunks, counts = split_into_chunks(texts)
        batches = np.split(
            chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH)
        )
        tokens, peaks, max_responses = map(
            np.concatenate, zip(*map(self._convolve, batches))
        )
        # Use float64 from here on so a score does not depend on the other texts in its batch.
        pooled = max_responses.astype(np.float64) + weights["filter_bias"]
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        offsets = np.cumsum(counts) - counts
        means = np.add.reduceat(hidden, offsets) / counts[:, None]
        summary = np.hstack([means, np.maximum.reduceat(hidden, offsets)])
        logits = summary @ weights["output"] + weights["output_bias"]
        probabilities = np.exp(-np.logaddexp(0, -logits))
        return _ForwardPass(
            tokens, counts, peaks, pooled, hidden, summary, probabilities
        )

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._forward(texts).probabilities

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to the weights."""
        weights = self.weights
        cache = self._forward(texts)
        grad_logits = (cache.probabilities - labels) / len(texts)
        text_ids = np.repeat(np.arange(len(texts)), cache.counts)
        grad_mean, grad_max = np.hsplit(
            np.outer(grad_logits, weights["output"])[text_ids], 2
        )
        is_max = cache.hidden == cache.summary[text_ids, HIDDEN:]
        ties = np.add.reduceat(
            is_max.astype(int), np.cumsum(cache.counts) - cache.counts
        )[text_ids]
        grad_hidden = (
            grad_mean / cache.counts[text_ids, None] + grad_max * is_max / ties
        )
        grad_hidden *= cache.hidden > 0
        grad_pool = grad_hidden @ weights["hidden"].T

        # Only tokens in a filter's argmax window get a gradient; sum per filter, tap and token.
        rows = np.arange(len(text_ids))[:, None, None]
        peak_tokens = cache.symbols[rows, cache.peaks[..., None] + np.arange(WIDTH)]
        bins = (
            np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * VOCAB_SIZE
            + peak_tokens
        )
        grad_token = np.bincount(
            bins.ravel(), grad_pool.repeat(WIDTH), FILTERS * WIDTH * VOCAB_SIZE
        )
        grad_token = grad_token.reshape(FILTERS * WIDTH, VOCAB_SIZE)
        return {
            "embedding": grad_token.T @ weights["filters"].reshape(-1, EMBEDDING),
            "filters": (grad_token @ weights["embedding"]).reshape(
                FILTERS, WIDTH, EMBEDDING
            ),
            "filter_bias": grad_pool.sum(axis=0),
            "hidden": cache.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ cache.summary,
            "output_bias": grad_logits.sum(keepdims=True),
        }
