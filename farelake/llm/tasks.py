"""Helpers for processing Arrow batches in Python workers with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of an array or batch, each within ``max_bytes`` or a single row."""
    if len(values) > 1 and values.nbytes > max_bytes:
        midpoint = len(values) // 2
        yield from iter_slices(values.slice(0, midpoint), max_bytes)
        yield from iter_slices(values.slice(midpoint), max_bytes)
    elif len(values):
        yield values


def make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to non-empty slices from :func:`iter_slices`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, iter_slices(batch, max_bytes))

    return F.arrow_udf(process_batches, result_type)


class _PickleWithCode:
    """Serializes a value and its class's code with cloudpickle; unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model, which each Python worker caches across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))
