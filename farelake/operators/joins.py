"""Helpers for size-based broadcast joins, salted joins and null-safe joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.operators.frames import all_of, estimate_size_bytes
from farelake.runtime.session import get_shuffle_partitions


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its file-based size estimate is within the threshold.

    The threshold is the session's ``spark.sql.autoBroadcastJoinThreshold``. A larger DataFrame is
    returned unchanged and uses a shuffle join, where adaptive query execution splits hot keys.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return F.broadcast(df) if size_bytes <= threshold else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(column(key), aliases[key]) for key in keys}
        )
    return joined.drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting ``df`` by column ``salt_by`` to distribute each key across tasks.

    A ``lookup`` row is replicated only for the salts that occur with its key, which avoids
    needlessly replicating rare keys. ``df`` is scanned twice, first for only ``keys`` and
    ``salt_by``.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def hot_key_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting only the few known hot keys of ``df`` by column ``salt_by``.

    ``hot_keys`` maps a key's ``xxhash64`` to its number of splits, and is broadcast. It affects
    only partitioning, never the join result.
    """
    if not hot_keys:
        return df.join(lookup, key, how)
    hot_key_table = pa.table(
        {"_hash": list(hot_keys), "_parts": list(hot_keys.values())}
    )
    split_counts = F.broadcast(df.sparkSession.createDataFrame(hot_key_table))
    df, lookup = (
        side.withColumn("_hash", F.xxhash64(key))
        .join(split_counts, "_hash", "left")
        .drop("_hash")
        for side in (df, lookup)
    )
    num_splits = F.coalesce("_parts", F.lit(1))
    salted = df.withColumn("_part", F.pmod(F.xxhash64(salt_by), num_splits)).drop(
        "_parts"
    )
    replicated = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_splits - 1))
    ).drop("_parts")
    return salted.join(replicated, [key, "_part"], how).drop("_part")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a file-backed ``lookup``, or use :func:`salted_join` if it is too large."""
    hinted = broadcast_if_small(lookup)
    if hinted is lookup:
        return salted_join(df, lookup, keys, salt_by, how)
    return df.join(hinted, list(keys), how)
