import operator
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest

from farelake.operators.trips import enrich
from farelake.quality import ERROR, WARNING, Check, queries, records, verify
from farelake.quality.history import MetricHistory
from farelake.quality.monitors import daily_alerts, reporting_gaps
from farelake.quality.rules import verify_rules
from farelake.quality.suites import build_review_checks, validate_batches
from farelake.sources.tables import TRIP_TABLES, ZONE_TABLE
from tests.support import (
    assert_matches_reference_sql,
    at,
    make_batched_trips_df,
    get_file_mtimes,
    make_df,
    name_of,
    raw_path,
    collect_sorted_rows,
    make_trip,
    make_zones_df,
)

RULE_SCHEMA = (
    "rule_id bigint, target_table string, check_name string, check_level string, "
    "rule_kind string, column_names array<string>, allowed_values array<string>, "
    "comparison string, threshold double"
)


def run_validation(spark, rows):
    trips_df = make_batched_trips_df(spark, rows)
    return validate_batches(enrich(trips_df, make_zones_df(spark)), trips_df)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.trip_quality_status, "quality/batch_verdicts"),
        (queries.review_check_suite, "quality/review_results"),
        (queries.suggest_quality_rules, "quality/suggested_rules"),
        (queries.check_completeness, "quality/column_completeness"),
        (queries.check_allowed_values, "quality/code_violations"),
        (queries.check_key_uniqueness, "quality/key_uniqueness"),
        (queries.check_batch_size, "quality/batch_sizes"),
        (queries.check_non_negative_minimum, "quality/measure_minimums"),
        (queries.fare_total_mismatches, "quality/fare_mismatches"),
        (queries.check_file_periods, "quality/file_periods"),
        (queries.delivery_timeliness, "quality/delivery_delays"),
        (queries.resent_rows_by_file, "quality/resent_rows"),
        (queries.cumulative_quality_metrics, "quality/cumulative_metrics"),
        (queries.quality_changes_between_runs, "quality/status_changes"),
        (queries.quality_failure_episodes, "quality/failure_episodes"),
        (queries.quality_metric_alerts, "quality/daily_alerts"),
        (queries.monthly_distribution_drift, "quality/distribution_drift"),
        (queries.vendor_reporting_gaps, "quality/reporting_gaps"),
        (queries.route_duration_outliers, "quality/duration_outliers"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def test_quality_report_has_messages_only_for_failures(spark, data_dir, duck):
    report_df = queries.trip_quality_report(spark, data_dir)
    assert_matches_reference_sql(
        report_df.drop("constraint_message"), duck, "quality/constraint_results"
    )
    for status, message in collect_sorted_rows(
        report_df, "constraint_status", "constraint_message"
    ):
        assert message == "" if status == "Success" else message


def test_audit_log_records_each_result_once_per_run(spark, data_dir, duck):
    audit_df = queries.quality_audit_log(spark, data_dir)
    assert_matches_reference_sql(
        audit_df.drop("validation_id", "message"), duck, "quality/audit_entries"
    )
    entries = collect_sorted_rows(audit_df, "validation_id", "status", "message")
    assert len({uuid.UUID(entry[0]) for entry in entries}) == len(entries)
    assert all(
        message == "" if status == "Success" else message
        for _, status, message in entries
    )


def brute_force_metric(rule, table):
    if rule["rule_kind"] == "size":
        return table.num_rows
    column_names = [name.lower() for name in rule["column_names"] or []]
    if not column_names or not set(column_names) <= set(table.column_names):
        return None
    values = table[column_names[0]].to_pylist()
    dtype = table[column_names[0]].type
    is_numeric = pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    row_results = []
    if rule["rule_kind"] == "uniqueness":
        key_counts = Counter(zip(*(table[name].to_pylist() for name in column_names)))
        key_counts.pop((None,) * len(column_names), None)
        row_results = [key_counts[key] == 1 for key in key_counts.elements()]
    elif rule["rule_kind"] == "min" and is_numeric:
        return min((value for value in values if value is not None), default=None)
    elif rule["rule_kind"] == "complete":
        row_results = [value is not None for value in values]
    elif rule["rule_kind"] == "non_negative" and is_numeric:
        row_results = [value is None or value >= 0 for value in values]
    elif rule["rule_kind"] == "contained_in" and dtype == pa.string():
        row_results = [
            value in [None, *(rule["allowed_values"] or [])] for value in values
        ]
    return sum(row_results) / len(row_results) if row_results else None


def test_declared_rules_match_row_by_row_evaluation(spark, data_dir, duck):
    tables = {
        name: duck.table(name).to_arrow_table() for name in [*TRIP_TABLES, ZONE_TABLE]
    }
    rules = duck.sql("FROM quality_rules ORDER BY rule_id").to_arrow_table().to_pylist()
    for rule in rules:
        compare = {"=": operator.eq, ">=": operator.ge, "<=": operator.le}[
            rule["comparison"]
        ]
        rule["metric"] = brute_force_metric(rule, tables[rule["target_table"]])
        rule["passed"] = rule["metric"] is not None and compare(
            rule["metric"], rule["threshold"]
        )
    failed_checks = {
        (rule["target_table"], rule["check_name"])
        for rule in rules
        if not rule["passed"]
    }
    for rule in rules:
        check_failed = (rule["target_table"], rule["check_name"]) in failed_checks
        rule["check_status"] = rule["check_level"] if check_failed else "Success"

    def get_worst_status(target_table):
        statuses = [
            rule["check_status"]
            for rule in rules
            if rule["target_table"] == target_table
        ]
        return max(statuses, key=["Success", "Warning", "Error"].index)

    assert collect_sorted_rows(queries.verify_quality_rules(spark, data_dir)) == [
        (
            rule["rule_id"],
            rule["target_table"],
            rule["check_name"],
            rule["metric"],
            "Success" if rule["passed"] else "Failure",
            rule["check_status"],
            get_worst_status(rule["target_table"]),
        )
        for rule in rules
    ]


def test_invalid_rule_fails_without_affecting_other_rules(spark):
    df = make_df(
        spark, [("a", 1), ("a", None), (None, None)], text="string", number="bigint"
    )
    rules = [
        (
            1,
            "t",
            "good",
            "Error",
            "uniqueness",
            ["TEXT", "number", "text"],
            None,
            "=",
            1.0,
        ),
        (2, "t", "good", "Error", "contained_in", ["text"], ["a", None], "=", 1.0),
        (3, "t", "bad", "Warning", "complete", ["text", "number"], None, ">=", 0.0),
        (4, "t", "bad", "Warning", "contained_in", ["number"], ["1"], ">=", 0.0),
        (5, "t", "bad", "Warning", "min", [None], None, ">=", 0.0),
        (6, "t", "bad", "Warning", "size", ["ignored"], None, "<>", 0.0),
        (7, "elsewhere", "good", "Error", "size", None, None, ">=", 0.0),
    ]
    result_df = verify_rules(spark.createDataFrame(rules, RULE_SCHEMA), {"t": df})
    assert collect_sorted_rows(result_df.drop("target_table", "check_name")) == [
        (1, 1.0, "Success", "Success", "Warning"),
        (2, 1.0, "Success", "Success", "Warning"),
        (3, None, "Failure", "Warning", "Warning"),
        (4, None, "Failure", "Warning", "Warning"),
        (5, None, "Failure", "Warning", "Warning"),
        (6, 3.0, "Failure", "Warning", "Warning"),
        (7, None, "Failure", "Error", "Error"),
    ]


def test_review_suite_runs_on_any_table(spark):
    rows = [("cab", 1, 40), ("van", 2, 55), ("bus", 4, None)]
    fleet_df = make_df(spark, rows, kind="string", seats="bigint", age="bigint")
    result_df = verify(
        fleet_df, build_review_checks("seats", "age", "kind", ["bus", "cab", "van"])
    )
    assert set(
        collect_sorted_rows(result_df, "constraint_name", "metric", "constraint_status")
    ) == {
        ("size", 3.0, "Success"),
        ("min", 1.0, "Failure"),
        ("complete", 2 / 3, "Failure"),
        ("unique", 1.0, "Success"),
        ("contained_in", 1.0, "Success"),
        ("non_negative", 1.0, "Success"),
    }
    assert Counter(collect_sorted_rows(result_df, "check_status", "suite_status")) == {
        ("Error", "Error"): 6,
        ("Warning", "Error"): 6,
    }


def test_groups_are_validated_independently_and_missing_group_fails(spark):
    df = make_df(
        spark, [("a", 1), ("a", 1), (None, 2)], **{"part": "string", "a.b": "bigint"}
    )
    checks = [
        Check(ERROR, "filled").is_complete("a.b"),
        Check(WARNING, "keys").is_unique("a.b"),
    ]
    result_df = verify(
        df, checks, by=["part"], groups=make_df(spark, [("b",)], part="string")
    )
    assert collect_sorted_rows(
        result_df.select("part", "checked_rows", "suite_status").distinct()
    ) == [
        ("a", 2, "Warning"),
        ("b", 0, "Error"),
        (None, 1, "Success"),
    ]


def test_report_writes_one_file_per_batch_and_rerun_overwrites_only_its_batch(
    spark, tmp_path
):
    february_trip = make_trip("2024-02-05", source_path=raw_path("2024/02"))
    records.write_quality_report(
        run_validation(spark, [make_trip(), february_trip]), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert [path.read_text().split(",")[0] for path in mtimes_before] == [
        "check_name"
    ] * 2
    records.write_quality_report(
        run_validation(spark, [make_trip(), make_trip()]), str(tmp_path)
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert len(mtimes_after) == 2
    assert [
        path.parent.name for path, _ in mtimes_before.items() & mtimes_after.items()
    ] == ["month=02"]


def test_audit_log_retry_appends_only_missing_entries(spark, tmp_path):
    run = records.Run.start(
        datetime(2024, 5, 1, 8, tzinfo=timezone(timedelta(hours=2)))
    )
    assert run.timestamp == "2024-05-01T06:00:00Z"
    records.append_audit_log(run_validation(spark, [make_trip()]), str(tmp_path), run)
    entries_before = collect_sorted_rows(records.read_audit_log(spark, str(tmp_path)))
    retry_results_df = run_validation(
        spark, [make_trip(), make_trip(source_path=raw_path("2024/02"))]
    )
    records.append_audit_log(retry_results_df, str(tmp_path), run)
    entries_after = collect_sorted_rows(records.read_audit_log(spark, str(tmp_path)))
    assert set(entries_before) < set(entries_after) and len(entries_after) == 14
    assert records.Run.start().id != records.Run.start().id


def test_metric_history_detects_cross_batch_duplicates_from_stored_state(
    spark, tmp_path
):
    history = MetricHistory(spark, str(tmp_path))
    history.add(make_batched_trips_df(spark, [make_trip(), make_trip(minutes=5)]))
    for _ in range(2):
        history.add(
            make_batched_trips_df(
                spark, [make_trip(source_path=raw_path("2024/02"), vendorid=None)]
            )
        )
        metrics = collect_sorted_rows(
            history.read(), "month", "row_count", "vendor_completeness", "uniqueness"
        )
        assert metrics == [("01", 2, 1.0, 1.0), ("02", 3, 2 / 3, 1 / 3)]

    history.add(make_batched_trips_df(spark, [make_trip(minutes=5)]))
    assert collect_sorted_rows(history.read(), "row_count", "uniqueness") == [
        (1, 1.0),
        (2, 1.0),
    ]


def test_volume_spike_alert_requires_baseline(spark):
    volumes = {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 3, 8: 2, 9: 30}
    rows = [
        make_trip(f"2024-01-0{day}")
        for day, volume in volumes.items()
        for _ in range(volume)
    ]
    alerts_df = daily_alerts(make_batched_trips_df(spark, rows)).filter("alert")
    assert collect_sorted_rows(alerts_df, "pickup_date", "metric_name") == [
        (at("2024-01-09").date(), "row_count")
    ]


def test_reporting_gap_must_exceed_six_hours(spark):
    pickups = [
        "2024-01-05 01:00:00.9",
        "2024-01-05 07:00:00.999",
        "2024-01-05 13:00:01",
    ]
    gaps_df = reporting_gaps(
        make_batched_trips_df(spark, [make_trip(pickup) for pickup in pickups])
    )
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_seconds") == [
        (at("2024-01-05 07:00"), 21_601)
    ]
