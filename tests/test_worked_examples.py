"""End-to-end query tests on small synthetic inputs, with hand-computed results for boundary cases."""

import pytest

from farelake.layouts import ALL_LAYOUTS, RIDE_APP
from farelake.operators import queries as operators
from farelake.operators.trips import enrich
from farelake.plans import queries as plans
from farelake.quality import incidents, records
from farelake.quality import queries as quality
from farelake.reports import queries as reports
from farelake.streaming import queries as streaming
from tests.odd_rows import payload, make_s3_record
from tests.support import (
    EVENT_COLUMNS,
    ZONE_COLUMNS,
    at,
    make_batched_trips_df,
    make_df,
    raw_path,
    collect_sorted_rows,
    make_trip,
    write_parquet_file,
    make_zones_df,
)

JANUARY = raw_path("2024/01")
FEBRUARY = raw_path("2024/02")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on only the given rows and a two-zone lookup table."""

    def run_query(query, *columns, yellow=(), rides=(), messages=()):
        rows_by_table = {"yellow_trips": yellow, "fhvhv_trips": rides}
        for layout in ALL_LAYOUTS:
            write_parquet_file(
                tmp_path / f"{layout.table}.parquet",
                layout.columns,
                rows_by_table.get(layout.table, ()),
            )
        events = [
            (message_id, at(sent_at), body)
            for message_id, (sent_at, body) in enumerate(messages)
        ]
        write_parquet_file(tmp_path / "upload_events.parquet", EVENT_COLUMNS, events)
        write_parquet_file(
            tmp_path / "zone_lookup.parquet",
            ZONE_COLUMNS,
            [("1", "EWR"), ("2", "Queens")],
        )
        return collect_sorted_rows(query(spark, str(tmp_path)), *columns)

    return run_query


def test_summary_preserves_precision_of_extreme_values(run):
    rows = [make_trip(route=(1, 2), trip_distance=1.0049996, total_amount=1e17)]
    rows += [make_trip(route=(2, 2), trip_distance=miles) for miles in (1e19, 2.0)]
    measures = ["avg_trip_distance", "total_trip_distance", "avg_total_amount"]
    actual = run(plans.monthly_trip_etl, *measures, yellow=rows)
    assert actual == [(1.0, 1.0, 1e17), (5e18, 1e19, 13.0)]
    tiny_distance_rows = [make_trip(trip_distance=4e-7)]
    assert run(
        plans.merge_late_trips, "total_trip_distance", yellow=tiny_distance_rows
    ) == [(4e-7,)]


def test_job_arguments_url_decode_only_key_prefix_of_first_record(run):
    key = "raw/green/year%3D2024/month%3D01/a%3Db.parquet"
    bodies = [
        payload(make_s3_record(key), make_s3_record("other")),
        payload(make_s3_record("raw/green/month=1/a")),
        "[]",
    ]
    messages = [("2024-02-01", body) for body in bodies]
    columns = [
        "message_id",
        "status",
        "object_key",
        "object_file",
        "vehicle_type",
        "month",
    ]
    assert run(operators.upload_job_arguments, *columns, messages=messages) == [
        (0, "start", "raw/green/year=2024/month=01", "a%3Db.parquet", "green", "01"),
        (1, "no_period", "raw/green/month=1", "a", None, None),
        (2, "bad_event", None, None, None, None),
    ]


def test_json_payload_with_trailing_content_is_rejected(run):
    # These suffixes deliberately make the JSON malformed.
    suffixes = [',"x":1', ',"is_json":true} junk', ",1", "]", ',"x"]', " {}"]
    messages = [
        ("2024-02-01", payload(make_s3_record(JANUARY)) + suffix) for suffix in suffixes
    ]
    inputs = {"yellow": [make_trip()], "messages": messages}
    assert run(operators.upload_job_arguments, "status", **inputs) == [
        ("bad_event",)
    ] * len(suffixes)
    assert run(operators.reconcile_uploads_with_files, "status", **inputs) == [
        ("unannounced",)
    ]
    assert run(streaming.stream_upload_ledger, **inputs) == []
    assert run(streaming.upload_triggered_etl, **inputs) == []


def test_batch_size_check_requires_three_rows_and_half_of_previous_month(run):
    row_counts = {"01": 6, "02": 3, "03": 2, "05": 7, "06": 3}
    rows = [
        make_trip(source_path=raw_path(f"2024/{month}"))
        for month, count in row_counts.items()
        for _ in range(count)
    ]
    assert run(
        quality.check_batch_size, "month", "row_count", "status", yellow=rows
    ) == [
        ("01", 6, "Success"),
        ("02", 3, "Success"),
        ("03", 2, "Failure"),
        ("04", 0, "Failure"),
        ("05", 7, "Success"),
        ("06", 3, "Failure"),
    ]


def test_allowed_values_check_accepts_null_and_breaks_ties_by_smallest_value(run):
    codes = [("Y", 4), (None, None), ("y", 1), ("N ", 2)]
    rows = [
        make_trip(store_and_fwd_flag=flag, payment_type=payment)
        for flag, payment in codes
    ]
    columns = ["column_name", "violations", "compliance", "status", "top_violation"]
    assert run(quality.check_allowed_values, *columns, yellow=rows) == [
        ("payment_type", 0, 1.0, "Success", None),
        ("store_and_fwd_flag", 2, 0.5, "Failure", "N "),
    ]


def test_distribution_drift_is_kolmogorov_smirnov_distance(run):
    rows = [
        make_trip(trip_distance=miles, fare_amount=None)
        for miles in (1.0, 2.0, 2.0, 9.0)
    ]
    rows += [
        make_trip(trip_distance=miles, source_path=FEBRUARY) for miles in (2.0, 3.0)
    ]
    columns = ["column_name", "value_count", "previous_count", "ks_distance"]
    assert run(quality.monthly_distribution_drift, *columns, yellow=rows) == [
        ("fare_amount", 2, 0, None),
        ("total_amount", 2, 4, 0.0),
        ("trip_distance", 2, 4, 0.25),
    ]


def test_duration_on_iqr_fence_is_not_an_outlier(run):
    # Q1 and Q3 are 10 and 12 minutes, so the IQR fences are 7 and 15. Seven trips are too small a sample.
    rows = [
        make_trip(minutes=minutes) for minutes in (7, 10, 10, 11, 11, 11, 12, 15, 16)
    ]
    rows += [
        make_trip(minutes=minutes, route=(1, 1)) for minutes in (5, 5, 5, 5, 5, 5, 900)
    ]
    columns = ["duration_seconds", "lower_fence", "upper_fence"]
    assert run(quality.route_duration_outliers, *columns, yellow=rows) == [
        (960, 420.0, 900.0)
    ]


def test_suggested_rules_allow_up_to_ten_distinct_values_and_pass_at_threshold(run):
    rows = [
        make_trip(
            route=(n % 10, n),
            extra=0.0 if n < 6 else None,
            source_path=raw_path("2023/12"),
        )
        for n in range(11)
    ]
    rows += [
        make_trip(route=(10 * (n == 0), 1), extra=-1.0 if n < 27 else None)
        for n in range(50)
    ]
    columns = ["column_name", "rule_kind", "threshold", "test_metric", "holds"]
    rules = {
        row[:2]: row[2:]
        for row in run(quality.suggest_quality_rules, *columns, yellow=rows)
    }
    assert rules["extra", "complete"] == (0.54, 0.54, True)
    assert rules["extra", "non_negative"] == (1.0, 0.46, False)
    assert rules["pulocationid", "contained_in"] == (1.0, 0.98, False)
    assert ("dolocationid", "contained_in") not in rules


def test_file_period_check_breaks_ties_by_earliest_month(run):
    pickup_times = ["2024-01-31 23:49", "2024-01-31 23:50"]
    rows = [
        make_trip(time, source_path=path)
        for time in pickup_times
        for path in (JANUARY, FEBRUARY, "x")
    ]
    rows.append(make_trip(None, source_path="y"))
    columns = ["source_path", "likely_month", "likely_share", "status"]
    assert run(quality.check_file_periods, *columns, yellow=rows) == [
        (JANUARY, "2024-01", 0.5, "ok"),
        (FEBRUARY, "2024-01", 0.5, "wrong_month"),
        ("x", "2024-01", 0.5, "misfiled"),
        ("y", None, None, "undated"),
    ]


def test_batch_completes_at_first_notification_for_its_last_file(run):
    late_path = raw_path(name="late")
    unannounced_path = raw_path(name="silent")
    notifications = [
        ("2024-02-01", JANUARY),
        ("2024-02-03 23:59", late_path),
        ("2024-03-01", JANUARY),
    ]
    actual = run(
        quality.delivery_timeliness,
        *["files", "announced_files", "last_file_at", "days_to_complete"],
        yellow=[
            make_trip(source_path=path)
            for path in (JANUARY, late_path, unannounced_path)
        ],
        messages=[
            (sent_at, payload(make_s3_record(path))) for sent_at, path in notifications
        ],
    )
    assert actual == [(3, 2, at("2024-02-03 23:59"), 3)]


def test_resent_rows_are_attributed_only_to_original_file(run):
    rows = [
        make_trip(source_path=path)
        for path in (JANUARY, JANUARY, FEBRUARY, FEBRUARY, "misfiled")
    ]
    rows.append(make_trip(source_path=FEBRUARY, extra=1.01))
    columns = ["source_path", "original_path", "resent_rows"]
    actual = run(quality.resent_rows_by_file, *columns, yellow=rows)
    assert actual == [("misfiled", JANUARY, 1), (FEBRUARY, JANUARY, 2)]


def test_wait_times_include_zero_and_exclude_negative_values(run):
    request_times = [
        at(f"2024-01-05 {time}") for time in ("10:01", "10:00", "09:58", "09:48")
    ]
    rides = [
        make_trip(layout=RIDE_APP, request_datetime=time)
        for time in [*request_times, None]
    ]
    actual = run(
        reports.ride_app_wait_times, "trips", "median_wait", "p90_wait", rides=rides
    )
    assert actual == [(3, 2.0, pytest.approx(10.0))]


def test_incidents_use_highest_entry_id_and_skip_malformed_entries(spark):
    entries = [
        ("2024-03-09T23:00:00Z", "a", "Failure"),
        ("2024-03-10T01:00:00Z", "a", "Success"),
        ("2024-03-10T01:00:00Z", "a", "Failure"),
        ("2024-03-11T00:00:00Z", "a", "Success"),
        ("2024-03-11T00:00:00Z", "b", "Success"),
        ("2024-03-11T05:00:00Z", "a", "Failure"),
        ("2024-03-11T05:00:00Z", "c", "Success"),
        ("2024-03-12T00:00:00Z", "a", "success"),
        *(
            (time, "a", "Success")
            for time in ("2024-04-31T00:00:00Z", "2024-04-30T23:59:60Z")
        ),
        *(
            (time, "a", "Success")
            for time in ("2024-04-30T24:00:00Z", "2024-04-30T00:00:00Z\n")
        ),
    ]
    string_columns = dict.fromkeys(
        ["run_timestamp", "constraint_name", "status"], "string"
    )
    audit_df = make_df(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
        entry_id="bigint",
        **string_columns,
    )
    audit_df = audit_df.selectExpr(
        "*", "'t' vehicle_type", "'y' year", "'m' month", "'why' message"
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            incidents.failure_episodes(audit_df.union(audit_df))
        )
    ] == [
        (
            "a",
            "2024-03-09T23:00:00Z",
            "2024-03-10T01:00:00Z",
            2,
            "2024-03-11T00:00:00Z",
            90_000,
        ),
        ("a", "2024-03-11T05:00:00Z", "2024-03-11T05:00:00Z", 1, None, None),
    ]
    changes_df = incidents.diff_latest_runs(audit_df)
    assert collect_sorted_rows(
        changes_df, "constraint_name", "change_kind", "message"
    ) == [
        ("a", "broke", "why"),
        ("b", "removed", None),
        ("c", "added", "why"),
    ]


def test_audit_runs_validate_independently_and_log_recovery(spark, tmp_path):
    path = str(tmp_path / "audit")
    for run_date, rows in [
        ("2024-05-01", [make_trip(), make_trip()]),
        ("2024-05-02", [make_trip()]),
    ]:
        trips_df = make_batched_trips_df(spark, rows)
        records.audit_batches(
            enrich(trips_df, make_zones_df(spark)), trips_df, path, at(run_date)
        )
    audit_df = records.read_audit_log(spark, path)
    changes_df = incidents.diff_latest_runs(audit_df)
    assert collect_sorted_rows(changes_df, "constraint_name", "change_kind") == [
        ("unique_trip", "recovered")
    ]
    assert collect_sorted_rows(
        incidents.failure_episodes(audit_df), "seconds_to_recover"
    ) == [(86_400,)]
