"""Estimate each month's tariff from its metered trips using linear regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.operators.frames import all_of, alias_columns
from farelake.operators.trips import is_valid_trip, with_duration

METERED_RATE = 1
MIN_TRIPS = 10
PLAUSIBLE_MAXIMUM = {"trip_distance": 100, "trip_duration": 180, "fare_amount": 500}

# Miles and minutes are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Return least-squares ``base_fare``, ``per_mile``, ``per_minute`` and ``rmse`` per batch.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation
    fits all batches. The estimates are null if miles or minutes are constant or collinear.
    """
    is_plausible = all_of(
        (F.col(name) > 0) & (F.col(name) <= limit)
        for name, limit in PLAUSIBLE_MAXIMUM.items()
    )
    metered = with_duration(
        trips.filter(is_valid_trip() & (F.col("ratecodeid") == METERED_RATE))
    )
    miles, minutes, fare = PLAUSIBLE_MAXIMUM

    # x1 = miles, x2 = minutes, y = fare
    var_x1 = F.var_pop(miles)
    var_x2 = F.var_pop(minutes)
    cov_x1_x2 = F.covar_pop(miles, minutes)
    cov_x1_y = F.covar_pop(miles, fare)
    cov_x2_y = F.covar_pop(minutes, fare)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    is_solvable = all_of(F.min(name) < F.max(name) for name in (miles, minutes)) & (
        determinant > var_x1 * var_x2 * _COLLINEARITY_TOLERANCE
    )
    per_mile = F.when(
        is_solvable, (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / determinant
    )
    per_minute = F.when(
        is_solvable, (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / determinant
    )
    residual_variance = F.var_pop(fare) - per_mile * cov_x1_y - per_minute * cov_x2_y
    aggregates = {
        "trips": F.count("*"),
        "base_fare": F.avg(fare)
        - per_mile * F.avg(miles)
        - per_minute * F.avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.abs(residual_variance)),
    }
    tariffs = (
        metered.filter(is_plausible)
        .groupBy(BATCH_COLUMNS)
        .agg(*alias_columns(aggregates))
    )
    return tariffs.filter(F.col("trips") >= MIN_TRIPS)
