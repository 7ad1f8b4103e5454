"""Entry points that train and apply each model on a directory of source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal
from farelake.layouts import (
    DROPOFF,
    FOR_HIRE,
    METERED,
    PICKUP,
    RIDE_APP,
    ROUTE,
    TRIP_KEY,
)
from farelake.models import anomalies, demand, duration, zone_rhythms
from farelake.models.pickup_borough import impute_boroughs
from farelake.models.tariff import fit_tariffs
from farelake.operators.frames import union_tables
from farelake.runtime.workspace import checkpoint, create_workspace, materialize
from farelake.sources import tables


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metered batch's tariff to distinguish fare changes from travel pattern changes."""
    return fit_tariffs(tables.read_batched_trips(spark, data_dir, METERED))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, train_before: str = "2024-03-01"
) -> DataFrame:
    """Train and save a duration model on metered trips before ``train_before``, and score the rest."""
    trips = duration.plausible_trips(tables.read_trips(spark, data_dir, METERED))
    trips = trips.select("table_name", PICKUP, *ROUTE, "trip_distance", "trip_duration")
    before_cutoff = F.col(PICKUP) < timestamp_ntz_literal(train_before)
    training_trips = trips.filter(before_cutoff)
    test_trips = trips.filter(~before_cutoff)
    if training_trips.isEmpty():
        return duration.predict_baseline(test_trips)
    model_path = f"{create_workspace(spark, 'models')}/duration"
    duration.train(training_trips, model_path)
    return duration.predict(test_trips, model_path)


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    history_from: str = "2023-10-01",
    history_to: str = "2024-03-17",
    days: int = 14,
) -> DataFrame:
    """Forecast daily pickups per zone after the history period, alongside the actual counts."""
    start_date = date.fromisoformat(history_from)
    end_date = date.fromisoformat(history_to)
    daily_counts = demand.daily_pickups(
        tables.read_trips(spark, data_dir), start_date, end_date + timedelta(days)
    )
    return demand.forecast_pickups(checkpoint(daily_counts), start_date, end_date, days)


def cluster_zones_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four hourly demand patterns, such as office, residential and nightlife."""
    profiles = zone_rhythms.hourly_profiles(tables.read_trips(spark, data_dir))
    return zone_rhythms.cluster_profiles(profiles)


def impute_pickup_borough(
    spark: SparkSession, data_dir: str, train_before: str = "2024-03-01"
) -> DataFrame:
    """Impute the pickup borough for for-hire trips that the monthly job drops because it is missing."""
    deliveries = tables.read_deliveries(spark, data_dir, [FOR_HIRE, RIDE_APP])
    trips = union_tables(
        {
            name: df.select(*TRIP_KEY, "dispatching_base_num")
            for name, df in deliveries.items()
        }
    )
    imputed = impute_boroughs(
        trips, tables.read_zones(spark, data_dir), timestamp_ntz_literal(train_before)
    )
    return imputed.select(
        "table_name",
        PICKUP,
        DROPOFF,
        "dolocationid",
        "row_role",
        "actual_borough",
        "predicted_borough",
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit anomaly baselines on metered trips and score each trip against them."""
    feature_cols = [
        "trip_distance",
        "ratecodeid",
        "payment_type",
        "fare_amount",
        "total_amount",
    ]
    trips = tables.read_trips(spark, data_dir, METERED)
    trips = trips.select("table_name", "source_path", *TRIP_KEY, *feature_cols)
    return anomalies.score_trips(trips, materialize(anomalies.fit_baselines(trips)))
