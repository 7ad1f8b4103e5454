"""Reports that read only the summary table, so their cost does not grow with trip volume.

The summary's sums include trips with a null vendor but its ``total_trips`` does not, and the
averages here inherit that mismatch. Null boroughs form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import (
    BATCH_COLUMNS,
    batch_month_index,
    batch_month_label,
)
from farelake.functions.exact import rounded_sum_ratio, rounded_sum

# Routes with this many trips or fewer are too small a sample for the revenue ranking.
MIN_ROUTE_TRIPS = 100


def _pickup_borough() -> Column:
    return F.col("puborough").alias("pickup_borough")


def _dropoff_borough() -> Column:
    return F.col("doborough").alias("dropoff_borough")


def _total_trips() -> Column:
    return F.sum("total_trips").alias("total_trips")


def _sort_descending(report: DataFrame, measure_col: str) -> DataFrame:
    tiebreakers = (
        F.asc_nulls_last(name) for name in report.columns if name != measure_col
    )
    return report.orderBy(F.desc_nulls_last(measure_col), *tiebreakers)


def _average_per_trip(
    stage: DataFrame, borough: Column, total_col: str, output_col: str
) -> DataFrame:
    average = rounded_sum_ratio(F.col(total_col), F.sum("total_trips"))
    return _sort_descending(
        stage.groupBy(borough).agg(average.alias(output_col)), output_col
    )


def distance_by_pickup_borough(stage: DataFrame) -> DataFrame:
    """Return the average miles per trip for each pickup borough, longest first."""
    return _average_per_trip(
        stage, _pickup_borough(), "total_trip_distance", "avg_trip_distance"
    )


def duration_by_dropoff_borough(stage: DataFrame) -> DataFrame:
    """Return the average minutes per trip for each dropoff borough, longest first."""
    return _average_per_trip(
        stage, _dropoff_borough(), "total_trip_duration", "avg_trip_duration"
    )


def trips_by_month(stage: DataFrame) -> DataFrame:
    """Count trips per pickup borough and batch month across all vehicle types.

    Results are sorted by month, then by trip count descending.
    """
    return (
        stage.groupBy(_pickup_borough(), batch_month_label().alias("year_month"))
        .agg(_total_trips())
        .orderBy(
            "year_month", F.desc("total_trips"), F.asc_nulls_last("pickup_borough")
        )
    )


def revenue_by_route(stage: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Return the average revenue per trip by vehicle type and borough pair, highest first.

    Only groups with more than ``min_trips`` trips are included.
    """
    trip_count = F.col("total_trips")
    avg_revenue = rounded_sum_ratio(
        F.col("avg_total_amount"), F.sum(trip_count), weight=trip_count
    )
    routes = stage.groupBy("vehicle_type", _pickup_borough(), _dropoff_borough()).agg(
        avg_revenue.alias("avg_revenue_per_trip"), _total_trips()
    )
    eligible_routes = routes.filter(F.col("total_trips") > min_trips).drop(
        "total_trips"
    )
    return _sort_descending(eligible_routes, "avg_revenue_per_trip")


def rollup_totals(stage: DataFrame) -> DataFrame:
    """Roll up totals by vehicle type, year, month and pickup borough, including a grand total.

    ``depth`` is the number of those columns that a row is grouped by. It distinguishes the null
    borough of a subtotal row from the group of trips whose borough is unknown.
    """
    dimensions = [*BATCH_COLUMNS, "pickup_borough"]
    measures = ["total_trip_distance", "total_trip_duration"]
    return (
        stage.withColumnRenamed("puborough", "pickup_borough")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            _total_trips(),
            *(rounded_sum(F.col(name)).alias(name) for name in measures),
        )
        .select("depth", *dimensions, "total_trips", *measures)
    )


def trip_growth(stage: DataFrame) -> DataFrame:
    """Compute month-over-month growth and year-to-date trips per batch and pickup borough."""
    series_keys = ["vehicle_type", "pickup_borough"]
    month_window = Window.partitionBy(series_keys).orderBy("index")
    is_consecutive = F.lag("index").over(month_window) == F.col("index") - 1
    ytd_window = Window.partitionBy(*series_keys, "year").orderBy("month")
    return (
        stage.groupBy(*BATCH_COLUMNS, _pickup_borough())
        .agg(_total_trips())
        .withColumn("index", batch_month_index())
        .withColumn(
            "previous_trips",
            F.when(is_consecutive, F.lag("total_trips").over(month_window)),
        )
        .withColumns(
            {
                "growth": F.try_divide(
                    F.col("total_trips") - F.col("previous_trips"), "previous_trips"
                ),
                "year_to_date_trips": F.sum("total_trips").over(ytd_window),
            }
        )
        .drop("index")
    )
