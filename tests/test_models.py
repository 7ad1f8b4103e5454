"""Test the models. Accuracy is measured on sf0.01, the smallest scale factor with enough held-out rows."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal
from farelake.models import anomalies, demand, duration, queries, zone_rhythms
from farelake.models.pickup_borough import impute_boroughs
from farelake.models.tariff import fit_tariffs
from farelake.plain_sql import load_sql
from tests.support import (
    assert_equals_sql,
    make_batched_trips_df,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    make_trip,
    make_zones_df,
)

ALL_TRIPS = load_sql("sources/all_trips")
METERED_TRIPS = load_sql("sources/metered_trips")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


def test_tariffs_match_least_squares(spark, data_dir, duck):
    batches = duck.sql(load_sql("models/tariff_observations")).fetchall()
    actual = collect_sorted_rows(queries.fit_fare_model(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*batch[:3], len(batch[3])) for batch in batches
    ]
    for row, batch in zip(actual, batches):
        features = np.array(batch[3])[:, :3]
        fares = np.array(batch[3])[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        assert row[4:] == pytest.approx(
            [*coefficients, np.sqrt(np.mean((features @ coefficients - fares) ** 2))]
        )


@pytest.mark.parametrize(
    "miles, expected",
    [
        (lambda step: step**2 / 10, pytest.approx((3.0, 2.5, 0.5, 0.0), abs=1e-6)),
        (lambda step: step * 0.3, (None,) * 4),
        (lambda step: 0.7, (None,) * 4),
    ],
    ids=["independent", "proportional", "constant"],
)
def test_recovers_tariff_unless_features_are_collinear(spark, miles, expected):
    rows = [
        make_trip(
            minutes=step,
            trip_distance=miles(step),
            fare_amount=3 + 2.5 * miles(step) + step / 2,
        )
        for step in range(1, 11)
    ]
    (fitted,) = collect_sorted_rows(fit_tariffs(make_batched_trips_df(spark, rows)))
    assert fitted[4:] == expected


def test_duration_model_beats_constant_speed_baseline(spark, data_dir, duck):
    plausible_trips_sql = f"SELECT * FROM ({load_sql('models/plausible_trips')})"
    predictions_df = queries.predict_trip_duration(spark, data_dir)
    holdout_sql = f"{plausible_trips_sql} WHERE pickup_datetime >= '2024-03-01'"
    assert_equals_sql(predictions_df.drop("predicted_duration"), duck, holdout_sql)

    train_pdf = duck.sql(
        f"{plausible_trips_sql} WHERE pickup_datetime < '2024-03-01'"
    ).df()
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_duration.between(1, 180).all()
    assert len(predictions_pdf) >= 100
    minutes_per_mile = train_pdf.trip_duration.sum() / train_pdf.trip_distance.sum()
    mae = (
        (predictions_pdf.predicted_duration - predictions_pdf.trip_duration)
        .abs()
        .mean()
    )
    assert (
        mae
        <= 0.9
        * (
            predictions_pdf.trip_distance * minutes_per_mile
            - predictions_pdf.trip_duration
        )
        .abs()
        .mean()
    )


def test_duration_prediction_handles_unseen_zones_without_target_leakage(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    duration.train(
        duration.plausible_trips(make_batched_trips_df(spark, [make_trip()])),
        model_path,
    )
    test_rows = [make_trip(minutes=minutes, route=(-5, 2**50)) for minutes in (2, 150)]
    predictions_df = duration.predict(
        duration.plausible_trips(make_batched_trips_df(spark, test_rows)), model_path
    )
    assert (
        collect_sorted_rows(predictions_df, "predicted_duration")
        == [(pytest.approx(10.0),)] * 2
    )


def test_unseen_zones_do_not_reuse_known_zone_effects(spark, tmp_path):
    model_path = str(tmp_path / "model")
    train_rows = [
        make_trip(minutes=minutes, route=(zone, 2))
        for zone, minutes in [(1, 5), (192, 80)] * 9
    ]
    duration.train(
        duration.plausible_trips(make_batched_trips_df(spark, train_rows)), model_path
    )
    test_df = make_batched_trips_df(
        spark, [make_trip(route=(zone, 2)) for zone in (1, 192, 270, 999)]
    )
    predictions_df = duration.predict(duration.plausible_trips(test_df), model_path)
    minutes = [
        row[1]
        for row in collect_sorted_rows(
            predictions_df, "pulocationid", "predicted_duration"
        )
    ]
    assert minutes == pytest.approx([5, 80, 20, 20], rel=0.01)


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(zone_rhythms, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(zone_rhythms, "_MAX_STARTS", 1)
    rows = [make_trip(f"2024-01-05 {zone:02}:00", route=(zone, 1)) for zone in range(9)]
    with pytest.raises(RuntimeError, match="did not settle"):
        zone_rhythms.cluster_profiles(
            zone_rhythms.hourly_profiles(make_batched_trips_df(spark, rows * 20))
        )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, duck):
    pickups_sql = f"SELECT pulocationid, pickup_datetime::DATE FROM ({ALL_TRIPS})"
    counts = Counter(row for row in duck.sql(pickups_sql).fetchall() if None not in row)
    zones = sorted(
        {zone for zone, day in counts if date(2023, 10, 1) <= day <= date(2024, 3, 17)}
    )
    days = [date(2024, 3, 18) + timedelta(offset) for offset in range(14)]
    forecast = collect_sorted_rows(queries.forecast_zone_demand(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (z, day, counts[z, day]) for z in zones for day in days
    ]
    assert all(0 <= row[3] < np.inf for row in forecast)
    assert sum(row[2] for row in forecast) >= 2000
    last_week_start = date(2024, 3, 11)
    baseline_forecast = (
        counts[zone, last_week_start + timedelta(day.weekday())]
        for zone, day, *_ in forecast
    )
    baseline_error = sum(
        abs(prediction - row[2]) for prediction, row in zip(baseline_forecast, forecast)
    )
    assert sum(abs(row[3] - row[2]) for row in forecast) <= 0.95 * baseline_error


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    train_start = date(2024, 1, 1)
    train_end = date(2024, 1, 28)
    days = [train_start + timedelta(offset) for offset in range(35)]
    rows = [
        (1, str(day), 9999 if day > train_end else 100 if day.weekday() < 5 else 20)
        for day in days
    ]
    daily_df = make_df(
        spark, rows, pulocationid="bigint", pickup_date="string", trips="bigint"
    )
    daily_df = daily_df.withColumn("pickup_date", F.to_date("pickup_date"))
    forecast = collect_sorted_rows(
        demand.forecast_pickups(daily_df, train_start, train_end, 7)
    )
    assert [row[2:] for row in forecast] == [(9999, 100.0)] * 5 + [(9999, 20.0)] * 2


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, duck):
    zones = duck.sql(
        f"""SELECT pulocationid, list(hour(pickup_datetime)) FROM ({ALL_TRIPS})
            WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL
            GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1"""
    ).fetchall()
    profiles = {
        zone: np.bincount(hours, minlength=24) / len(hours) for zone, hours in zones
    }
    actual = collect_sorted_rows(queries.cluster_zones_by_demand(spark, data_dir))
    expected = [(zone, len(hours), profiles[zone].argmax()) for zone, hours in zones]
    assert [row[:3] for row in actual] == expected
    zones_by_cluster = {
        row[3]: [other[0] for other in actual if other[3] == row[3]] for row in actual
    }
    assert len(zones_by_cluster) == min(4, len(zones))
    centroids = {
        cluster_id: np.mean([profiles[z] for z in cluster_zones], axis=0)
        for cluster_id, cluster_zones in zones_by_cluster.items()
    }
    for zone, _, _, cluster, distance in actual:
        assert cluster == min(zones_by_cluster[cluster])
        assert distance == pytest.approx(
            np.linalg.norm(profiles[zone] - centroids[cluster])
        )
        assert (
            distance
            <= min(np.linalg.norm(profiles[zone] - c) for c in centroids.values())
            + 1e-6
        )


@pytest.mark.parametrize(
    "hours, expected", [([8, 8], [1, 1]), ([8, 22, 8, 22, 8], [1, 2, 1, 2, 1])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours, expected):
    rows = [
        make_trip(f"2024-01-05 {hour:02}:00", route=(zone, 1))
        for zone, hour in enumerate(hours, 1)
    ]
    profiles_df = zone_rhythms.hourly_profiles(make_batched_trips_df(spark, rows * 20))
    assert [
        row[3]
        for row in collect_sorted_rows(zone_rhythms.cluster_profiles(profiles_df))
    ] == expected


def test_borough_imputation_beats_majority_class_baseline(spark, data_dir, duck):
    labelled_sql = f"SELECT * FROM ({load_sql('models/borough_roles')})"
    predictions_df = queries.impute_pickup_borough(spark, data_dir)
    expected_sql = f"{labelled_sql} WHERE row_role IN ('missing', 'test')"
    assert_equals_sql(predictions_df.drop("predicted_borough"), duck, expected_sql)

    train_labels = (
        duck.sql(f"{labelled_sql} WHERE row_role = 'train'").df().actual_borough
    )
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_borough.isin(train_labels).all()
    test_pdf = predictions_pdf[predictions_pdf.row_role == "test"]
    assert len(test_pdf) >= 1000
    accuracy = (test_pdf.predicted_borough == test_pdf.actual_borough).mean()
    assert accuracy >= (test_pdf.actual_borough == train_labels.mode()[0]).mean() + 0.1


@pytest.mark.parametrize(
    "train_before, expected", [("2024-02-01", "Manhattan"), ("2024-01-01", None)]
)
def test_imputation_handles_single_row_or_empty_training_set(
    spark, train_before, expected
):
    trips_df = make_batched_trips_df(
        spark, [make_trip(), make_trip(minutes=-4, route=(None, 77))]
    )
    trips_df = trips_df.withColumn("dispatching_base_num", F.lit(None).cast("string"))
    imputed_df = impute_boroughs(
        trips_df, make_zones_df(spark), timestamp_ntz_literal(train_before)
    )
    assert collect_sorted_rows(
        imputed_df.where("row_role = 'missing'"), "predicted_borough"
    ) == [(expected,)]


def test_all_trips_are_scored_and_anomaly_rate_is_low(spark, data_dir, duck):
    scores_pdf = queries.score_trip_anomalies(spark, data_dir).toPandas()
    assert len(scores_pdf) == len(duck.sql(METERED_TRIPS).df())
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert scores_pdf.is_anomaly.sum() <= 0.05 * len(scores_pdf)
    distance_outliers_pdf = scores_pdf[scores_pdf.trip_distance > 500]
    assert len(distance_outliers_pdf) > 0 and distance_outliers_pdf.is_anomaly.all()


def test_flags_anomalous_combinations_of_normal_values(spark):
    rng = random.Random(6)

    def make_noisy_trip(route, miles, minutes, fare, label="normal", total=None):
        noise = rng.uniform(0.9, 1.1)
        charges = {
            "fare_amount": fare * noise,
            "total_amount": (total or fare * 1.2) * noise,
        }
        return make_trip(
            minutes=minutes * rng.uniform(0.9, 1.1),
            route=route,
            trip_distance=miles,
            store_and_fwd_flag=label,
            **charges,
        )

    rows = [make_noisy_trip((1, 2), 1.0, 6, 7.0) for _ in range(200)]
    rows += [make_noisy_trip((1, 3), 18.0, 45, 60.0) for _ in range(200)]
    rows += [
        make_noisy_trip((1, 2), 18.0, 45, 60.0, "distance_for_route"),
        make_noisy_trip((1, 3), 18.0, 6, 60.0, "duration_for_distance"),
        make_noisy_trip((1, 2), 1.0, 6, 60.0, "fare_for_ride"),
        make_noisy_trip((1, 2), 1.0, 6, 7.0, "total_for_fare", total=72.0),
        make_noisy_trip((7, 8), 4.0, 15, 900.0, "fare_for_ride"),
        {"source_path": rows[0]["source_path"]},
    ]
    trips_df = make_batched_trips_df(spark, rows)
    anomalies_df = anomalies.score_trips(
        trips_df, anomalies.fit_baselines(trips_df)
    ).where("is_anomaly")
    labels = sorted(row["store_and_fwd_flag"] for row in rows[400:405])
    assert collect_sorted_rows(
        anomalies_df, "store_and_fwd_flag", "oddest_aspect"
    ) == list(zip(labels, labels))
