import pytest

from farelake.operators.summary import SUMMARY_KEY
from farelake.reports import from_summary, from_trips, queries
from tests.support import (
    assert_matches_reference_sql,
    at,
    make_batched_trips_df,
    make_df,
    name_of,
    collect_sorted_rows,
    make_trip,
)


def stage(spark, rows):
    key_schema = dict.fromkeys(SUMMARY_KEY, "string")
    return make_df(
        spark, rows, **key_schema, total_trips="bigint", avg_total_amount="double"
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.avg_distance_by_pickup_borough, "reports/distance_by_pickup_borough"),
        (
            queries.avg_duration_by_dropoff_borough,
            "reports/duration_by_dropoff_borough",
        ),
        (queries.trips_by_borough_month, "reports/trips_by_month"),
        (queries.revenue_by_vehicle_route, "reports/revenue_by_route"),
    ],
    ids=name_of,
)
def test_ranking_matches_reference_sql_in_order(
    spark, data_dir, duck, query, statement
):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement, ordered=True)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stage_rollup_totals, "reports/rollup_totals"),
        (queries.monthly_trip_growth, "reports/trip_growth"),
        (queries.top_zone_routes_by_revenue, "reports/top_routes_by_revenue"),
        (queries.hourly_demand_profile, "reports/hourly_demand"),
        (queries.vehicle_type_share, "reports/vehicle_shares"),
        (queries.ride_app_wait_times, "reports/waiting_times"),
        (queries.peak_concurrent_trips, "reports/daily_peaks"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def test_route_revenue_requires_more_than_100_trips_across_months(spark):
    rows = [
        ("green", "2024", "01", "Bronx", "Bronx", 100, 99.0),
        ("green", "2024", "01", "Queens", None, 100, 10.1),
        ("green", "2024", "02", "Queens", None, 1, None),
        ("green", "2024", "01", "EWR", "EWR", 101, None),
    ]
    assert [
        tuple(row)
        for row in from_summary.revenue_by_route(stage(spark, rows)).collect()
    ] == [
        ("green", "Queens", None, 10.0),
        ("green", "EWR", "EWR", None),
    ]


def test_growth_spans_year_boundary_but_not_missing_month(spark):
    monthly_counts = [
        ("2023", "12", 4),
        ("2024", "01", 6),
        ("2024", "03", 0),
        ("2024", "04", 5),
    ]
    rows = [
        ("green", year, month, None, "EWR", trip_count)
        for year, month, trip_count in monthly_counts
    ]
    growth_df = from_summary.trip_growth(stage(spark, rows))
    assert collect_sorted_rows(
        growth_df, "year", "month", "previous_trips", "growth", "year_to_date_trips"
    ) == [
        ("2023", "12", None, None, 4),
        ("2024", "01", 4, 0.5, 6),
        ("2024", "03", None, None, 6),
        ("2024", "04", 0, None, 11),
    ]


def test_daily_peaks_include_multi_day_trips_and_treat_dropoff_as_exclusive(spark):
    rows = [
        make_trip("2024-01-05 23:00", 3000),
        make_trip("2024-01-07 09:00", 30),
        make_trip("2024-01-07 09:30"),
    ]
    peaks_df = from_trips.daily_peaks(make_batched_trips_df(spark, rows))
    assert collect_sorted_rows(peaks_df, "peak_at", "trips", "peak_trips") == [
        (at("2024-01-05 23:00"), 1, 1),
        (at("2024-01-07 09:00"), 2, 2),
    ]
