"""Cumulative quality metrics per vehicle type, updated incrementally by month.

Two state tables avoid rereading earlier raw files: each batch's deltas to the running totals, and
the occurrence count of each trip key per batch. The latter detects duplicates across batches.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.batches import (
    BATCH_COLUMNS,
    BATCH_SCHEMA,
    Batch,
    batch_month_label,
)
from farelake.functions.clock import day_label, time_bucket
from farelake.layouts import PICKUP, TRIP_KEY, TRIP_KEY_SCHEMA
from farelake.operators.frames import any_of
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.runtime.session import collect_bounded, run_concurrently
from farelake.runtime.task_memory import limit_task_size
from farelake.runtime.workspace import checkpoint, materialize
from farelake.sources.raw import read_raw_trips
from farelake.sources.stored import StoredTable

_KEYS_SCHEMA = f"{TRIP_KEY_SCHEMA}, copies bigint, pickup_day string"
_DELTAS_SCHEMA = "rows bigint, vendor_rows bigint, smallest_amount double, key_rows bigint, single_keys bigint"
_METRICS_SCHEMA = "row_count bigint, vendor_completeness double, min_total_amount double, uniqueness double"


class MetricHistory:
    """Metric history persisted under ``path``, with one row per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        def make_table(name: str, schema: str, partition_by: list[str]) -> StoredTable:
            return StoredTable(
                spark, f"{path}/{name}", f"{BATCH_SCHEMA}, {schema}", partition_by
            )

        self._keys = make_table("trip-keys", _KEYS_SCHEMA, BATCH_COLUMNS)
        self._additions = make_table("additions", _DELTAS_SCHEMA, BATCH_COLUMNS)
        self._metrics = make_table("metrics", _METRICS_SCHEMA, [])

    def read(self) -> DataFrame:
        """Return each vehicle type's cumulative metrics up to and including each batch."""
        return self._metrics.read()

    def add_raw_batches(self, raw_path: str, batches: Iterable[Batch]) -> None:
        """Read only the given batches' files from the raw layer and :meth:`add` them."""
        self.add(read_raw_trips(self._keys.spark, raw_path, batches))

    def add(self, trips_df: DataFrame) -> None:
        """Upsert complete batches into the history.

        Metrics for months before the earliest input batch are unchanged. Later months are
        recomputed from the stored keys.
        """
        with limit_task_size(trips_df.sparkSession):
            self._add(trips_df)

    def _add(self, trips_df: DataFrame) -> None:
        totals_df, _ = run_concurrently(
            trips_df.sparkSession,
            [
                partial(checkpoint, _compute_batch_totals(trips_df)),
                partial(
                    self._keys.replace_partitions,
                    _count_key_occurrences(trips_df),
                    rebalance=False,
                ),
            ],
        )
        (start_month,) = totals_df.agg(F.min(batch_month_label())).first()
        if start_month is None:
            return
        stored_df = (
            self._additions.read()
            .filter(batch_month_label() >= start_month)
            .select(totals_df.columns)
        )
        affected_df = totals_df.unionByName(
            stored_df.join(totals_df, BATCH_COLUMNS, "left_anti")
        )
        key_deltas_df = _compute_key_deltas(self._keys_that_matter(start_month))
        self._additions.replace_partitions(
            affected_df.join(key_deltas_df, BATCH_COLUMNS, "left")
        )
        self._metrics.replace_partitions(
            _compute_cumulative_metrics(self._additions.read())
        )

    def _keys_that_matter(self, start_month: str) -> DataFrame:
        """Return keys from ``start_month`` onward, plus earlier keys with a matching pickup minute.

        Keys are stored sorted by pickup day, so the scan skips unaffected days. Unaffected minutes
        in the remaining days are filtered out before the shuffle.
        """
        keys_df = self._keys.read().withColumn("minute", time_bucket(F.col(PICKUP), 60))
        if self._additions.is_new():
            return keys_df
        is_recent = batch_month_label() >= start_month
        join_keys = ["vehicle_type", "minute"]
        affected_minutes_df = materialize(
            keys_df.filter(is_recent).select(*join_keys, "pickup_day").distinct()
        )
        affected_days = [
            day
            for (day,) in collect_bounded(
                affected_minutes_df.select("pickup_day").distinct(), "days"
            )
        ]
        candidates_df = keys_df.filter(
            ~is_recent & F.col("pickup_day").isin(affected_days)
        )
        earlier_df = join_null_safe(
            candidates_df,
            broadcast_if_small(affected_minutes_df.select(join_keys)),
            join_keys,
            "semi",
        )
        return keys_df.filter(is_recent).unionByName(earlier_df)


def _compute_batch_totals(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(BATCH_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.count("vendorid").alias("vendor_rows"),
        F.min("total_amount").alias("smallest_amount"),
    )


def _count_key_occurrences(trips_df: DataFrame) -> DataFrame:
    keyed_df = trips_df.filter(any_of(F.col(name).isNotNull() for name in TRIP_KEY))
    counts_df = keyed_df.groupBy(*BATCH_COLUMNS, *TRIP_KEY).agg(
        F.count("*").alias("copies")
    )
    counts_with_day_df = counts_df.withColumn("pickup_day", day_label(F.col(PICKUP)))
    return counts_with_day_df.sortWithinPartitions(*BATCH_COLUMNS, "pickup_day")


def _compute_key_deltas(keys_df: DataFrame) -> DataFrame:
    """Compute each batch's ``key_rows`` and net change in the number of keys seen exactly once."""
    key_window = Window.partitionBy(*TRIP_KEY, "vehicle_type").orderBy("year", "month")
    running_count = F.col("copies_so_far")
    previous_count = running_count - F.col("copies")
    return (
        keys_df.withColumn("copies_so_far", F.sum("copies").over(key_window))
        .groupBy(BATCH_COLUMNS)
        .agg(
            F.sum("copies").alias("key_rows"),
            (F.count_if(running_count == 1) - F.count_if(previous_count == 1)).alias(
                "single_keys"
            ),
        )
    )


def _compute_cumulative_metrics(deltas_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("vehicle_type").orderBy("year", "month")
    row_count, vendor_rows, key_rows, single_keys = (
        F.sum(name).over(cumulative_window)
        for name in ["rows", "vendor_rows", "key_rows", "single_keys"]
    )
    return deltas_df.select(
        *BATCH_COLUMNS,
        row_count.alias("row_count"),
        (vendor_rows / row_count).alias("vendor_completeness"),
        F.min("smallest_amount").over(cumulative_window).alias("min_total_amount"),
        F.try_divide(single_keys, key_rows).alias("uniqueness"),
    )
