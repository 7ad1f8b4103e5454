"""Entry points that run each report on a directory of source tables.

Summary-based reports materialize the summary first. If the lake is already loaded, pass its stage
table to the functions in :mod:`farelake.reports.from_summary` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.layouts import METERED, RIDE_APP
from farelake.plans.snapshot import materialize_summary
from farelake.reports import from_summary, from_trips
from farelake.sources import tables


def avg_distance_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup boroughs by average trip distance."""
    return from_summary.distance_by_pickup_borough(materialize_summary(spark, data_dir))


def avg_duration_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dropoff boroughs by average trip duration."""
    return from_summary.duration_by_dropoff_borough(
        materialize_summary(spark, data_dir)
    )


def trips_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup borough and month."""
    return from_summary.trips_by_month(materialize_summary(spark, data_dir))


def revenue_by_vehicle_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each vehicle type's high-volume borough pairs by revenue per trip."""
    return from_summary.revenue_by_route(materialize_summary(spark, data_dir))


def stage_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary into subtotals at every level and a grand total for dashboards."""
    return from_summary.rollup_totals(materialize_summary(spark, data_dir))


def monthly_trip_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month trip growth per vehicle type and pickup borough."""
    return from_summary.trip_growth(materialize_summary(spark, data_dir))


def top_zone_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone pairs by revenue for each metered batch."""
    trips = tables.read_batched_trips(spark, data_dir, METERED)
    return from_trips.top_routes_by_revenue(trips, tables.read_zones(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and median duration per vehicle type, borough, weekday and hour."""
    trips = tables.read_batched_trips(spark, data_dir)
    return from_trips.hourly_demand(trips, tables.read_zones(spark, data_dir))


def vehicle_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four vehicle types' shares of each borough's monthly pickups."""
    trips = tables.read_batched_trips(spark, data_dir)
    return from_trips.vehicle_shares(trips, tables.read_zones(spark, data_dir))


def ride_app_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare passenger wait times by ride-app company and borough."""
    rides = tables.read_deliveries(spark, data_dir, [RIDE_APP])[RIDE_APP.table]
    return from_trips.waiting_times(rides, tables.read_zones(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per day, a proxy for the required fleet size."""
    return from_trips.daily_peaks(tables.read_trips(spark, data_dir))
