"""Exact summary statistics for the numeric and timestamp columns of multiple tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    exact_epoch_seconds,
    from_epoch_seconds,
    time_bucket,
)
from farelake.functions.names import column
from farelake.operators.frames import (
    get_columns_by_type,
    aggregate_per_column,
    union_tables,
    create_string_df,
    union_all,
)
from farelake.operators.ranks import (
    Bucketing,
    exact_quantiles,
    log_buckets,
    order_statistics,
    value_counts,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
_COLUMN_KEY = ["table_name", "column_name"]
_TIME_BUCKET_SECONDS = 60


def select_columns_by_type(
    tables: Mapping[str, DataFrame], *types: str
) -> dict[str, DataFrame]:
    """Select the columns of the given types from each table, omitting tables that have none."""
    columns_by_table = {
        table: get_columns_by_type(df, *types) for table, df in tables.items()
    }
    if not any(columns_by_table.values()):
        raise ValueError(f"no table has a column of type {' or '.join(types)}")
    return {
        table: tables[table].select(*map(column, names))
        for table, names in columns_by_table.items()
        if names
    }


def _unpivot_tables(tables: Mapping[str, DataFrame], data_type: str) -> DataFrame:
    """Unpivot all tables to ``value`` and a column index, ``place``, a cheaper key than names."""
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        cells = F.posexplode(
            F.array(*(column(name).cast(data_type) for name in df.columns))
        )
        exploded_df = df.select(cells.alias("position", "value"))
        unpivoted_dfs.append(
            exploded_df.select((F.col("position") + offset).alias("place"), "value")
        )
        offset += len(df.columns)
    return union_all(unpivoted_dfs)


def _build_column_index(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each ``place`` index from :func:`_unpivot_tables` to its table and column name."""
    column_keys = [(table, name) for table, df in tables.items() for name in df.columns]
    rows = [(*key, str(index)) for index, key in enumerate(column_keys)]
    index_df = create_string_df(
        next(iter(tables.values())).sparkSession, [*_COLUMN_KEY, "place"], rows
    )
    return index_df.withColumn("place", F.col("place").cast("int"))


def _compute_moments(histogram_df: DataFrame) -> DataFrame:
    """Compute mean, sample stddev, min and max per column. Stddev uses the precomputed mean."""
    value, count = F.col("value"), F.col("count")
    mean = F.sum(value * count) / F.sum(count)
    means_df = histogram_df.groupBy("place").agg(mean.alias("mean_value"))
    sum_of_squares = F.sum(F.pow(value - F.col("mean_value"), 2) * count)
    # Safe to broadcast: the means have one row per column, regardless of table size.
    return (
        histogram_df.join(F.broadcast(means_df), "place")
        .groupBy("place", "mean_value")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias(
                "stddev_value"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def describe_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per numeric column.

    All statistics are derived from one histogram, so each table is scanned once.
    """
    numeric_tables = select_columns_by_type(tables, *NUMERIC_TYPES)
    values_df = _unpivot_tables(numeric_tables, "double")
    stat_columns = ["mean_value", "stddev_value", "min_value", *QUARTILES, "max_value"]
    return (
        _build_column_index(numeric_tables)
        .join(_compute_moments(value_counts(values_df, ["place"])), "place", "left")
        .join(
            exact_quantiles(values_df, ["place"], QUARTILES, log_buckets()),
            "place",
            "left",
        )
        .select(
            *_COLUMN_KEY,
            F.zeroifnull("value_count").alias("value_count"),
            *stat_columns,
        )
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def _timestamp_aggregates(name: str) -> dict[str, Column]:
    """Build aggregates for count, min, max and the mean truncated to seconds.

    The sum uses decimals because doubles lose precision.
    """
    timestamp = column(name)
    total_seconds = F.sum(exact_epoch_seconds(timestamp).cast("decimal(28,6)"))
    return {
        "value_count": F.count(timestamp),
        "mean_value": from_epoch_seconds(
            _floor_divide(total_seconds, F.count(timestamp))
        ),
        "min_value": F.min(timestamp),
        "max_value": F.max(timestamp),
    }


def _interpolate_timestamp(bounds: Column) -> Column:
    lower = epoch_micros(bounds["below"])
    upper = epoch_micros(bounds["above"])
    offset = F.floor((upper - lower) * bounds["share"].cast("decimal(3,2)"))
    return from_epoch_seconds(
        _floor_divide(lower + offset.cast("bigint"), F.lit(MICROS_PER_SECOND))
    )


def describe_timestamp_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, min, max, mean and quartiles per ``timestamp_ntz`` column.

    The mean and quartiles are truncated to seconds.
    """
    timestamp_tables = select_columns_by_type(tables, "timestamp_ntz")
    moments_df = union_tables(
        {
            table: aggregate_per_column(df, df.columns, _timestamp_aggregates)
            for table, df in timestamp_tables.items()
        }
    )
    quartiles_df = order_statistics(
        _unpivot_tables(timestamp_tables, "timestamp_ntz"),
        ["place"],
        QUARTILES,
        Bucketing(
            lambda timestamp: time_bucket(timestamp, _TIME_BUCKET_SECONDS),
            is_bounded=True,
        ),
        scan_twice=True,
    ).select(
        "place",
        *(_interpolate_timestamp(F.col(name)).alias(name) for name in QUARTILES),
    )
    return moments_df.join(
        quartiles_df.join(_build_column_index(timestamp_tables), "place"),
        _COLUMN_KEY,
        "left",
    ).select(
        *_COLUMN_KEY, "value_count", "mean_value", "min_value", *QUARTILES, "max_value"
    )
