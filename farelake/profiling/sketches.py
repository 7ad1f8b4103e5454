"""Approximate statistics from mergeable sketches, avoiding the full shuffle of exact results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA, batch_month_label
from farelake.functions.names import column
from farelake.layouts import ROUTE, TRIP_KEY
from farelake.operators.frames import (
    all_not_null,
    alias_columns,
    aggregate_per_column,
    union_tables,
)
from farelake.operators.trips import with_duration
from farelake.profiling.describe import NUMERIC_TYPES, QUARTILES, select_columns_by_type
from farelake.sources.stored import StoredTable

TRAVEL_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^17 registers take at most 128 KiB and give a standard error of 0.3%.
SKETCH_BITS = 17
# A KLL sketch of this size has a rank error below 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 12_000
MERGE_LANES = 1_024


def _lane() -> Column:
    """Return a partition-based salt so that no single reducer merges every task's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_LANES))


def _estimate_table_quartiles(df: DataFrame) -> DataFrame:
    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name).cast("double")
        return {
            "values": F.count(value),
            "low": F.min(value),
            "high": F.max(value),
            "sketch": F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        }

    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    has_values = F.kll_sketch_get_n_double(merged_sketch) > 0
    quartiles = (
        F.when(
            has_values, F.kll_sketch_get_quantile_double(merged_sketch, F.lit(fraction))
        ).alias(name)
        for name, fraction in QUARTILES.items()
    )
    return (
        aggregate_per_column(
            df.withColumn("_lane", _lane()), df.columns, build_aggregates, ["_lane"]
        )
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.min("low").alias("min_value"),
            *quartiles,
            F.max("high").alias("max_value"),
        )
    )


def estimate_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact count, min and max, and quartiles within 0.1% rank error, per numeric column."""
    estimates = {}
    for name, df in select_columns_by_type(tables, *NUMERIC_TYPES).items():
        # Add an all-null row so an empty table's columns are still reported. It affects no statistic.
        null_row_df = df.sparkSession.range(0, 1, numPartitions=1).select()
        estimates[name] = _estimate_table_quartiles(
            df.unionByName(null_row_df, allowMissingColumns=True)
        )
    return union_tables(estimates)


def estimate_travel_times(trips_df: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Count positive-duration trips per route and estimate their duration percentiles in minutes."""
    duration_minutes = F.col("trip_duration")
    # Reserve half of the error budget for merging partial sketches.
    percentiles = F.percentile_approx(
        duration_minutes, [*TRAVEL_TIME_QUANTILES.values()], round(2 / rank_error)
    )
    estimates = {
        name: percentiles[index] for index, name in enumerate(TRAVEL_TIME_QUANTILES)
    }
    return (
        with_duration(trips_df.filter(all_not_null(TRIP_KEY)))
        .filter(duration_minutes > 0)
        .groupBy(ROUTE)
        .agg(F.count("*").alias("trips"), *alias_columns(estimates))
    )


class TripKeySketches:
    """Persisted HyperLogLog sketches of trip keys, one per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{BATCH_SCHEMA}, row_count bigint, sketch binary"
        self._table = StoredTable(spark, path, schema, BATCH_COLUMNS)

    def add(self, trips_df: DataFrame) -> None:
        """Write or overwrite the sketches of complete batches, skipping keys with a null field."""
        sketches_df = (
            trips_df.filter(all_not_null(TRIP_KEY))
            .select(
                *BATCH_COLUMNS,
                _lane().alias("lane"),
                F.xxhash64(*TRIP_KEY).alias("key"),
            )
            .groupBy(*BATCH_COLUMNS, "lane")
            .agg(
                F.count("*").alias("rows"),
                F.hll_sketch_agg("key", SKETCH_BITS).alias("sketch"),
            )
            .groupBy(BATCH_COLUMNS)
            .agg(
                F.sum("rows").alias("row_count"),
                F.hll_union_agg("sketch").alias("sketch"),
            )
        )
        self._table.replace_partitions(sketches_df)

    def estimates(self) -> DataFrame:
        """Return row counts and estimated distinct keys per vehicle type and month.

        Only the sketches are read. Month ``all`` holds each type's total, in which a key that
        occurs in several months counts once.
        """
        return (
            self._table.read()
            .withColumn(
                "year_month", F.explode(F.array(batch_month_label(), F.lit("all")))
            )
            .groupBy("vehicle_type", "year_month")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
            )
            .withColumn("distinct_keys", F.least("distinct_keys", "row_count"))
        )
