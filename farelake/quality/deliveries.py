"""Quality checks on raw rows, run before the monthly filter drops invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, batch_month_index
from farelake.functions.exact import to_cents
from farelake.functions.names import column
from farelake.layouts import FARE_COMPONENTS
from farelake.operators.frames import alias_columns, aggregate_per_column
from farelake.quality.checks import status
from farelake.quality.metrics import Containment, NonNegativity
from farelake.runtime.workspace import checkpoint

# Valid meter codes: whether the record was buffered before sending, and the payment method.
METER_CODES = {"store_and_fwd_flag": ("Y", "N"), "payment_type": (1, 2, 3, 4)}
MIN_BATCH_ROWS = 3


def completeness(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the nulls in each non-grouping column per group. Empty strings are not null."""
    columns = [name for name in df.columns if name not in by]
    counts_df = aggregate_per_column(
        df,
        columns,
        lambda name: {"row_count": F.count("*"), "values": F.count(column(name))},
        by,
    )
    null_rows = F.col("row_count") - F.col("values")
    result_exprs = {
        "null_rows": null_rows,
        "completeness": F.try_divide("values", "row_count"),
        "status": status(null_rows == 0),
    }
    return counts_df.withColumns(result_exprs).drop("values")


def allowed_values(
    df: DataFrame, allowed: Mapping[str, Sequence], by: Sequence[str]
) -> DataFrame:
    """Count the non-null values outside the allowed set, per group and column.

    ``top_violation`` is the most frequent invalid value as a string, with ties going to the
    smallest. Valid rows are grouped under null, so a single scan counts valid and invalid rows.
    """
    invalid_values = {
        name: F.when(
            ~Containment(name, tuple(values)).passes(), column(name).cast("string")
        )
        for name, values in allowed.items()
    }
    is_violation = F.col("value").isNotNull()
    violations = F.sum(F.when(is_violation, F.col("count")).otherwise(0))
    top_violation = F.min(F.when(is_violation, F.struct(-F.col("count"), "value")))[
        "value"
    ]
    return (
        df.select(*by, *alias_columns(invalid_values))
        .unpivot(list(by), None, "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            violations.alias("violations"),
            ((F.sum("count") - violations) / F.sum("count")).alias("compliance"),
            status(violations == 0).alias("status"),
            top_violation.alias("top_violation"),
        )
    )


def check_non_negative_minimums(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Check, per group and column, that no value is negative and that the minimum is exactly 0."""
    metrics_df = aggregate_per_column(
        df,
        columns,
        lambda name: {
            "min_value": F.min(column(name)).cast("double"),
            "negative_rows": F.count("*") - NonNegativity(name).partial(),
            "compliance": F.try_divide(NonNegativity(name).partial(), F.count("*")),
        },
        by,
    )
    return metrics_df.withColumns(
        {
            "non_negative_status": status(F.col("negative_rows") == 0),
            "min_status": status(F.col("min_value") == 0),
        }
    )


def batch_sizes(files_df: DataFrame, min_rows: int = MIN_BATCH_ROWS) -> DataFrame:
    """Count rows per vehicle type and month, flagging months that look missing or truncated.

    ``files_df`` must have the batch columns and a ``row_count``. The calendar spans the earliest to
    the latest batch of any type, so a month missing for one type shows as 0. A month fails if it
    has fewer than ``min_rows`` rows, or fewer than half of the previous month's rows.
    """
    indexed_df = files_df.select(
        "vehicle_type", batch_month_index().alias("index"), "row_count"
    )
    delivered_df = checkpoint(indexed_df.filter(F.col("index").isNotNull()))
    month_range = delivered_df.agg(F.sequence(F.min("index"), F.max("index"))).scalar()
    vehicle_types_df = (
        delivered_df.select("vehicle_type").distinct().withColumn("span", month_range)
    )
    calendar_df = vehicle_types_df.select(
        "vehicle_type", F.explode("span").alias("index")
    )

    row_count = F.col("row_count")
    previous_count = F.col("previous_rows")
    month_window = Window.partitionBy("vehicle_type").orderBy("index")
    return (
        calendar_df.unionByName(delivered_df, allowMissingColumns=True)
        .groupBy("vehicle_type", "index")
        .agg(F.coalesce(F.sum(row_count), F.lit(0)).alias("row_count"))
        .select(
            "vehicle_type",
            F.format_string("%04d", F.floor(F.col("index") / 12)).alias("year"),
            F.format_string("%02d", F.col("index") % 12 + 1).alias("month"),
            row_count,
            F.lag(row_count).over(month_window).alias("previous_rows"),
        )
        .withColumn(
            "status",
            status(
                (row_count >= min_rows)
                & (row_count * 2 >= F.zeroifnull(previous_count))
            ),
        )
    )


def fare_mismatches(trips_df: DataFrame) -> DataFrame:
    """Reconcile ``total_amount`` with the sum of its components in cents, per batch and vendor."""
    component_total = sum(
        F.zeroifnull(to_cents(F.col(name))) for name in FARE_COMPONENTS
    )
    return (
        trips_df.filter(F.col("total_amount").isNotNull())
        .withColumn("difference", to_cents(F.col("total_amount")) - component_total)
        .groupBy(*BATCH_COLUMNS, "vendorid")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(~F.col("difference").eqNullSafe(0)).alias("mismatched_rows"),
            F.sum("difference").alias("net_difference_cents"),
            F.max(F.abs("difference")).alias("largest_difference_cents"),
        )
    )
