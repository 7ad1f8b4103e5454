"""Running totals and exact quantiles for groups of any size.

A window over a group, like Spark's exact ``percentile``, shuffles the whole group to one task. This
module counts equal values first, then partitions the distinct values into ordered buckets. One
window runs over a group's bucket totals and another within each bucket, so no task processes a
whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.frames import any_of, alias_columns
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.runtime.session import get_shuffle_partitions
from farelake.runtime.workspace import checkpoint, materialize

_SMALL_BUCKET_ROWS = 4096
_PARTS_PER_SPLIT = 256


class Bucketing(NamedTuple):
    """A strategy for assigning values to ordered buckets.

    ``of`` maps a value to its bucket; any non-decreasing function gives exact results.
    ``is_bounded`` indicates whether the number of distinct values per bucket is bounded.
    """

    of: Callable[[Column], Column]
    is_bounded: bool


def linear_buckets(width: int) -> Bucketing:
    """Return equal-width buckets. For integers, each holds at most ``width`` distinct values."""
    return Bucketing(lambda value: F.floor(value / width), is_bounded=True)


def log_buckets(resolution: int = 1024) -> Bucketing:
    """Return log-scale buckets whose width is ``1 / resolution`` of their distance from zero.

    Outliers add few buckets. Skewed buckets, such as those of large, closely spaced ids, are split.
    """

    def get_bucket(value: Column) -> Column:
        number = F.nanvl(value.cast("double"), F.lit(float("inf")))
        return F.floor(F.signum(number) * F.log1p(F.abs(number)) * resolution)

    return Bucketing(get_bucket, is_bounded=False)


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group."""
    return df.filter(F.col("value").isNotNull()).groupBy(*keys, "value").count()


def _compute_bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute the starting offset and totals of each weight column ``W`` per bucket.

    In the result, ``W`` is the sum over preceding buckets, ``W_within`` the sum within the bucket,
    and ``W_total`` the sum over the whole group.
    """
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums, offsets = {}, {}
    for weight in weights:
        bucket_sum = f"{weight}_within"
        sums[bucket_sum] = F.sum(weight)
        offsets[weight] = F.sum(bucket_sum).over(running_window) - F.col(bucket_sum)
        offsets[f"{weight}_total"] = F.sum(bucket_sum).over(group_window)
    return (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*alias_columns(sums))
        .withColumns(offsets)
    )


def _accumulate_within_buckets(
    offsets: DataFrame,
    histogram: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Compute running totals within each bucket, starting from the bucket's offset.

    The offset row has a null ``value``, so it sorts first in its bucket.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("value")
    totals = {}
    for weight in weights:
        totals[f"{weight}_through"] = F.sum(weight).over(bucket_window)
        totals[f"{weight}_total"] = F.max(f"{weight}_total").over(bucket_window)
    return (
        histogram.unionByName(offsets, allowMissingColumns=True)
        .select(*keys, "value", *weights, *alias_columns(totals))
        .filter(F.col("value").isNotNull())
    )


def _split_skewed_buckets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split skewed buckets into equal-width ranges until none exceeds the average rows per task.

    There cannot be more oversized buckets than tasks, which bounds the broadcast size.
    """
    bucketed = checkpoint(bucketed)
    bucket_keys = [*keys, "_bucket"]
    value, low = F.col("value"), F.col("_low")
    rows_per_task = bucketed.agg(
        F.count("*") / get_shuffle_partitions(bucketed.sparkSession)
    ).scalar()
    aggregates = {"rows": F.count("*"), "_low": F.min(value), "_high": F.max(value)}
    sub_bucket = F.floor(
        F.try_divide(value - low, F.col("_high") - low) * _PARTS_PER_SPLIT
    )
    while True:
        stats = bucketed.groupBy(bucket_keys).agg(*alias_columns(aggregates))
        skewed = stats.filter(
            F.col("rows") > F.greatest(rows_per_task, F.lit(_SMALL_BUCKET_ROWS))
        )
        skewed = skewed.filter(low < F.col("_high")).drop("rows")
        if skewed.isEmpty():
            return bucketed
        with_bounds = join_null_safe(
            bucketed, F.broadcast(checkpoint(skewed)), bucket_keys, "left"
        )
        refined_bucket = F.struct("_bucket", F.zeroifnull(sub_bucket).alias("part"))
        bucketed = with_bounds.withColumn("_bucket", refined_bucket).drop(
            "_low", "_high"
        )


def running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    bucketing: Bucketing,
) -> DataFrame:
    """Add each weight's running total by value (``W_through``) and group total (``W_total``).

    ``histogram`` has one row, or at most a few, per group of ``keys`` and non-null ``value``.
    """
    bucketed = histogram.withColumn("_bucket", bucketing.of(F.col("value")))
    if not bucketing.is_bounded:
        bucketed = _split_skewed_buckets(bucketed, keys)
    return _accumulate_within_buckets(
        _compute_bucket_offsets(bucketed, keys, weights), bucketed, keys, weights
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bucketing: Bucketing,
    scan_twice: bool = False,
) -> DataFrame:
    """Return the non-null values of column ``value`` that bracket each quantile, per group.

    The quantile ``p`` of ``value_count`` sorted values lies at position ``p * (value_count - 1)``.
    Its column is a struct of the values ``below`` and ``above`` that position, which are equal if
    the position is an integer, and the interpolation fraction ``share``.

    For high-cardinality data, counting values would shuffle nearly every row. With ``scan_twice``,
    the first scan counts only buckets, and the second reads the few that contain a quantile.
    """
    positions = {name: (F.col("count_total") - 1) * p for name, p in quantiles.items()}

    def contains_quantile(start: Column, size: Column) -> Column:
        return any_of(
            (pos > start - 1) & (pos < start + size) for pos in positions.values()
        )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("count_through") > position, F.col("value")))

    count = F.col("count")
    if scan_twice:
        values = df.filter(F.col("value").isNotNull()).select(*keys, "value")
        bucketed = values.withColumns(
            {"_bucket": bucketing.of(F.col("value")), "count": F.lit(1)}
        )
        offsets = _compute_bucket_offsets(bucketed, keys, ["count"])
        offsets = materialize(
            offsets.filter(contains_quantile(count, F.col("count_within")))
        )
        candidates = join_null_safe(
            bucketed, broadcast_if_small(offsets), [*keys, "_bucket"], "semi"
        )
        ranked = _accumulate_within_buckets(
            offsets, value_counts(candidates, [*keys, "_bucket"]), keys, ["count"]
        )
    else:
        ranked = running_totals(value_counts(df, keys), keys, ["count"], bucketing)

    quantile_bounds = {
        name: F.struct(
            get_value_at(F.floor(pos)).alias("below"),
            get_value_at(F.ceil(pos)).alias("above"),
            (pos - F.floor(pos)).alias("share"),
        )
        for name, pos in positions.items()
    }
    return (
        ranked.filter(contains_quantile(F.col("count_through") - count, count))
        .groupBy(*keys, "count_total")
        .agg(*alias_columns(quantile_bounds))
        .withColumnRenamed("count_total", "value_count")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bucketing: Bucketing,
) -> DataFrame:
    """Return ``value_count`` and the linearly interpolated quantiles of ``value`` per group."""

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}.below")
        upper = F.col(f"{name}.above")
        interpolated = lower + (upper - lower) * F.col(f"{name}.share")
        return F.when(lower == upper, lower).otherwise(interpolated)

    statistics = order_statistics(df, keys, quantiles, bucketing)
    return statistics.withColumns({name: interpolate(name) for name in quantiles})
