"""Forecast daily pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal
from farelake.layouts import PICKUP

# Half-life of the exponential decay applied to historical daily counts.
HALF_LIFE_DAYS = 56
# Weight, in trips, of the citywide prior used to smooth each zone's weekday distribution.
CITY_PRIOR_TRIPS = 100


def daily_pickups(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count ``trips`` per ``pulocationid`` and ``pickup_date`` in a date range, omitting zero counts."""
    pickup = F.col(PICKUP)
    in_range = (pickup >= timestamp_ntz_literal(str(start_date))) & (
        pickup < timestamp_ntz_literal(str(end_date + timedelta(1)))
    )
    return (
        trips.filter(in_range & F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.to_date(pickup).alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )


def _weekday_rates(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate expected pickups per zone and weekday, weighting recent weeks more heavily."""
    exposure = [0.0] * 7
    for age in range((end_date - start_date).days + 1):
        exposure[(end_date - timedelta(age)).weekday()] += 0.5 ** (age / HALF_LIFE_DAYS)

    weight = F.pow(0.5, F.datediff(F.lit(end_date), "pickup_date") / HALF_LIFE_DAYS)
    weekday_sums = (
        F.sum(
            F.when(
                F.weekday("pickup_date") == weekday, weight * F.col("trips")
            ).otherwise(0)
        )
        for weekday in range(7)
    )
    zone_counts = (
        history.groupBy("pulocationid")
        .agg(F.array(*weekday_sums).alias("week"))
        .select("pulocationid", F.posexplode("week").alias("weekday", "seen"))
    )
    city_counts = zone_counts.groupBy("weekday").agg(F.sum("seen").alias("city_seen"))
    zone_window = Window.partitionBy("pulocationid")
    zone_total = F.sum("seen").over(zone_window)
    city_share = F.col("city_seen") / F.sum("city_seen").over(zone_window)
    share = (F.col("seen") + city_share * CITY_PRIOR_TRIPS) / (
        zone_total + CITY_PRIOR_TRIPS
    )
    rate = F.try_divide(zone_total * share, F.get(F.lit(exposure), F.col("weekday")))
    return zone_counts.join(city_counts, "weekday").select(
        "pulocationid", "weekday", rate.alias("rate")
    )


def _poisson_median(rate: Column) -> Column:
    """Estimate the Poisson median using Choi's approximation (Proc. AMS 121, 1994)."""
    return F.greatest(F.floor(rate + 1 / 3 - F.try_divide(F.lit(0.02), rate)), F.lit(0))


def forecast_pickups(
    daily_counts: DataFrame, start_date: date, end_date: date, days: int
) -> DataFrame:
    """Forecast pickups for ``days`` days after ``end_date``, alongside actuals from ``daily_counts``.

    The history runs from ``start_date`` to ``end_date``. Every zone with a pickup in that period
    gets one row per forecast day. ``forecast_trips`` is the Poisson median at the zone's expected
    rate, since the median minimizes absolute error.
    """
    rates = _weekday_rates(
        daily_counts.filter(F.col("pickup_date").between(start_date, end_date)),
        start_date,
        end_date,
    )
    horizon = F.sequence(
        F.lit(end_date + timedelta(1)), F.lit(end_date + timedelta(days))
    )
    join_keys = ["pulocationid", "pickup_date"]
    return (
        rates.withColumn("pickup_date", F.explode(horizon))
        .filter(F.weekday("pickup_date") == F.col("weekday"))
        .join(daily_counts, join_keys, "left")
        .select(
            *join_keys,
            F.zeroifnull("trips").alias("actual_trips"),
            _poisson_median(F.col("rate")).cast("double").alias("forecast_trips"),
        )
    )
