"""Duplicate detection and deduplication by trip key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import all_not_null
from farelake.operators.joins import broadcast_if_small
from farelake.runtime.task_memory import split_skewed_joins, small_tasks_for
from farelake.runtime.workspace import materialize


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``copies``, ``files`` and distinct ``versions`` of each duplicated key.

    Rows with a null key column are ignored. Versions are compared on all columns except
    ``source_path``, so 1 means exact duplicates. Full rows are held in memory only for duplicated
    keys. The result is materialized eagerly, with tasks sized according to the input.
    """
    with small_tasks_for(df), split_skewed_joins(df.sparkSession):
        candidates = _filter_duplicate_candidates(df.filter(all_not_null(keys)), keys)
        return materialize(_count_duplicates(candidates, keys))


def _filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a duplicated key, plus rare false positives from hash collisions.

    The duplicated hashes are materialized so they can be broadcast if small enough. Otherwise they
    use a shuffle join, where adaptive query execution (AQE) can split a hot key.
    """
    key_hash = F.xxhash64(*keys)
    hashes = materialize(
        df.groupBy(key_hash.alias("_hash")).count().filter("count > 1").select("_hash")
    )
    build_side = broadcast_if_small(hashes)
    if build_side is hashes:
        # A sort-merge join would buffer every row; a hash join holds only one partition's hashes.
        build_side = hashes.hint("shuffle_hash")
    return df.join(build_side, key_hash == hashes["_hash"], "left_semi")


def _count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's copies, files and versions, using grouping sets to distribute the work."""
    record_columns = [name for name in df.columns if name != "source_path"]
    is_file_group = F.col("source_path").isNotNull()
    return (
        df.groupingSets([[*keys, "source_path"], record_columns], *df.columns)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_file_group, F.col("count"))).alias("copies"),
            F.count_if(is_file_group).alias("files"),
            F.count_if(~is_file_group).alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key and count the dropped duplicates in ``removed_rows``.

    Rows with a null key column are excluded. The row with the highest ``total_amount`` is kept, so
    a charge takes precedence over its refund. Ties are broken by the smallest ``source_path``.
    An aggregate is used instead of a window because partial aggregation keeps only one row per key
    in each task, so a hot key's rows are never all shuffled to one partition.
    """
    value_columns = [
        name for name in df.columns if name != "source_path" and name not in keys
    ]
    amount = F.col("total_amount")
    sort_key = F.struct(
        amount.isNull().alias("_lacks_amount"),
        (-amount).alias("_rank"),
        "source_path",
        *value_columns,
    )
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("_best"), (F.count("*") - 1).alias("removed_rows"))
        .select(*keys, "_best.*", "removed_rows")
        .select(*df.columns, "removed_rows")
    )
