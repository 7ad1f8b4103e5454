import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelake.layouts import YELLOW
from farelake.plans.landing import land_deliveries
from farelake.quality.records import read_audit_log
from farelake.runtime.session import scoped_settings
from farelake.runtime.workspace import checkpoint
from farelake.sources.stage import StageTable
from farelake.sources.stored import StoredTable
from farelake.sources.zones import write_zone_csv
from farelake.streaming import frequent_routes, ingest, ledger, queries, refunds, trips
from farelake.streaming.runner import Pace, StreamJob
from farelake.streaming.triggered import UploadTrigger
from tests.odd_rows import payload, make_s3_record
from tests.support import (
    EVENT_COLUMNS,
    assert_matches_reference_sql,
    at,
    get_file_mtimes,
    delivery,
    make_df,
    name_of,
    raw_path,
    collect_sorted_rows,
    make_trip,
    write_parquet_file,
    make_zones_df,
)


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))


def write_trips_to_inbox(job, name, rows):
    write_parquet_file(f"{job.inbox}/yellow_trips/{name}.parquet", YELLOW.columns, rows)


def write_messages_to_inbox(job, name, messages):
    rows = [(message_id, at(sent_at), body) for message_id, sent_at, body in messages]
    write_parquet_file(f"{job.inbox}/upload_events/{name}.parquet", EVENT_COLUMNS, rows)


def upload_trip_file(lake, path, rows):
    rows_with_path = [{**row, "source_path": path} for row in rows]
    write_parquet_file(Path(lake.raw).parent / path, YELLOW.columns, rows_with_path)


def inject_failure_after(monkeypatch, target, step_name, run_stream):
    """Fail the stream after the given step completes but before the micro-batch is committed."""
    original_step = getattr(target, step_name)

    def run_step_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(target, step_name, run_step_then_fail)
        run_stream()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.upload_triggered_etl, "streaming/summary_of_last_uploads"),
        (queries.incremental_file_ingest, "plans/metered_summary"),
        (queries.stream_upload_ledger, "streaming/upload_ledger"),
        (queries.stream_hourly_borough_pickups, "streaming/hourly_pickups"),
        (queries.stream_deduplicate_trips, "streaming/distinct_trips"),
        (queries.stream_quality_monitor, "streaming/file_defects"),
        (queries.stream_route_revenue, "streaming/route_revenue"),
        (queries.stream_match_refunds, "streaming/refund_matches"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def test_frequent_route_estimates_are_within_error_bounds(spark, data_dir, duck):
    routes = duck.sql("SELECT pulocationid, dolocationid FROM yellow_trips").fetchall()
    exact_counts = Counter(route for route in routes if None not in route)
    total = exact_counts.total()
    result = collect_sorted_rows(queries.approx_frequent_routes(spark, data_dir))
    assert {
        route for route in exact_counts if exact_counts[route] >= 0.002 * total
    } <= {r[:2] for r in result}
    for origin, destination, estimate, reported_total in result:
        assert reported_total == total
        assert exact_counts[origin, destination] >= 0.001 * total
        assert abs(estimate - exact_counts[origin, destination]) <= 0.001 * total


def test_route_summary_has_bounded_size_and_error(spark):
    rng = random.Random(4)
    micro_batches = [
        [(int(rng.paretovariate(0.7)), 1) for _ in range(1000)] for _ in range(4)
    ]
    summary_df = make_df(
        spark, [], pulocationid="bigint", dolocationid="bigint", trips="bigint"
    )
    for rows in micro_batches:
        counts_df = frequent_routes.count_routes(
            make_df(spark, rows, pulocationid="bigint", dolocationid="bigint")
        )
        summary_df = checkpoint(
            frequent_routes.merge_summaries(summary_df, counts_df, counters=19)
        )
        assert summary_df.count() <= 20
    estimates = {row[:2]: row[2] for row in collect_sorted_rows(summary_df)}
    assert estimates[None, None] == 4000
    for route, true_count in Counter(
        row for rows in micro_batches for row in rows
    ).items():
        assert 0 <= true_count - estimates.get(route, 0) <= 4000 / 20


def test_refund_matches_late_charge_after_failure(job, monkeypatch):
    def update_matches():
        return collect_sorted_rows(
            refunds.update_refund_matches(job), "refunds", "charges", "open_refunds"
        )

    write_trips_to_inbox(job, "refunds", [make_trip(total_amount=-13.0)] * 2)
    assert update_matches() == [(2, 0, 2)]
    write_trips_to_inbox(job, "charge", [make_trip()])
    inject_failure_after(monkeypatch, StoredTable, "replace_partitions", update_matches)
    assert update_matches() == [(2, 1, 1)]
    write_trips_to_inbox(job, "charges", [make_trip()] * 2)
    assert update_matches() == [(2, 3, 0)]


@pytest.mark.parametrize(
    "other_charges", [0, 3000], ids=["small increments", "large increments"]
)
def test_refund_matching_skips_invalid_rows_and_recovers_from_failure(
    job, monkeypatch, other_charges
):
    def write_micro_batch(name, *rows):
        filler_rows = [
            make_trip(route=(9, destination)) for destination in range(other_charges)
        ]
        write_trips_to_inbox(job, name, [*rows, *filler_rows])

    def make_payment(origin, amount):
        return make_trip(route=(origin, 2), total_amount=amount)

    def update_matches():
        return collect_sorted_rows(
            refunds.update_refund_matches(job), "pulocationid", "refunds", "charges"
        )

    invalid_rows = [
        {},
        make_trip(None, total_amount=-5.0),
        make_payment(None, -5.0),
        make_payment(1, None),
        make_payment(1, -0.004),
    ]
    write_micro_batch(
        "first",
        make_payment(1, 5.0),
        make_payment(2, -5.0),
        make_payment(2, -5.0),
        make_payment(3, 5.0),
        make_payment(3, -5.0),
    )
    assert update_matches() == [(2, 2, 0), (3, 1, 1)]
    write_micro_batch("unusable", *invalid_rows)
    assert update_matches() == [(2, 2, 0), (3, 1, 1)]
    write_micro_batch(
        "other sides",
        make_payment(1, -5.0),
        make_payment(1, 5.0),
        make_payment(2, 5.0),
        make_payment(3, 6.0),
    )
    inject_failure_after(monkeypatch, StoredTable, "replace_partitions", update_matches)
    assert update_matches() == [(1, 1, 2), (2, 2, 1), (3, 1, 1)]


def test_late_trip_updates_hourly_count_after_future_trip_and_failure(
    spark, job, monkeypatch
):
    def update_pickups():
        return collect_sorted_rows(
            trips.update_hourly_pickups(job, make_zones_df(spark)),
            "hour_start",
            "trips",
        )

    write_trips_to_inbox(job, "first", [make_trip(), make_trip("2061-01-01 00:30")])
    update_pickups()
    write_trips_to_inbox(job, "late", [make_trip("2024-01-05 10:59:59.9")])
    inject_failure_after(monkeypatch, StoredTable, "upsert", update_pickups)
    write_trips_to_inbox(job, "later", [make_trip()])
    assert update_pickups() == [(at("2024-01-05 10:00"), 3), (at("2061-01-01"), 1)]


def test_replayed_micro_batch_emits_no_duplicates(job, monkeypatch):
    write_trips_to_inbox(job, "first", [make_trip(), make_trip(), make_trip(None)])
    inject_failure_after(
        monkeypatch, StoredTable, "append", lambda: trips.update_distinct_trips(job)
    )
    write_trips_to_inbox(
        job,
        "second",
        [
            make_trip(None),
            make_trip(source_path=raw_path("2024/02")),
            make_trip(minutes=3),
        ],
    )
    assert trips.update_distinct_trips(job).count() == 3


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_edge_case_trips_are_emitted_exactly_once_after_failure(
    spark, job, monkeypatch, broadcast_limit
):
    edge_cases = [
        {},
        make_trip(),
        make_trip(None),
        make_trip(store_and_fwd_flag=""),
        make_trip(extra=float("nan")),
    ]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        write_trips_to_inbox(
            job, "first", [*edge_cases, *edge_cases, make_trip(extra=0.0)]
        )
        assert trips.update_distinct_trips(job).count() == 6
        write_trips_to_inbox(
            job, "second", [*edge_cases, make_trip(extra=-0.0), make_trip(extra=None)]
        )
        inject_failure_after(
            monkeypatch, StoredTable, "append", lambda: trips.update_distinct_trips(job)
        )
        write_trips_to_inbox(job, "empty", [])
        assert trips.update_distinct_trips(job).count() == 7


@pytest.mark.parametrize("failing_step", ["replace_partitions", "merge", "append"])
def test_ledger_counts_messages_exactly_once_after_failure_at_any_step(
    job, monkeypatch, failing_step
):
    monkeypatch.setattr(ledger, "INCREMENTS_PER_COMPACTION", 1)
    # The truncated payload is synthetic test data.
    first_messages = [
        (2, "2024-02-01", payload(make_s3_record("a%3D1", size=9))),
        (3, "2024-02-01", '{"Rec'),
    ]
    write_messages_to_inbox(job, "first", first_messages)
    inject_failure_after(
        monkeypatch, StoredTable, failing_step, lambda: ledger.update_upload_ledger(job)
    )
    write_messages_to_inbox(
        job,
        "second",
        [*first_messages, (1, "2024-01-01", payload(make_s3_record("a=1", size=4)))],
    )
    assert collect_sorted_rows(ledger.update_upload_ledger(job)) == [
        ("example-bucket", "a=1", 2, at("2024-01-01"), at("2024-02-01"), 9)
    ]
    assert collect_sorted_rows(
        ledger.get_malformed_messages_table(job).read(), "message_id"
    ) == [(3,)]


def test_ingest_refreshes_only_batches_with_a_new_file(spark, lake, monkeypatch):
    def run_ingest():
        return collect_sorted_rows(
            ingest.ingest_new_files(spark, lake), "month", "total_trips"
        )

    write_zone_csv(make_zones_df(spark), lake.zones)
    upload_trip_file(lake, raw_path(), [make_trip()])
    upload_trip_file(lake, raw_path("2024/02"), [make_trip("2024-02-05")])
    upload_trip_file(lake, raw_path("2024/1"), [make_trip()])
    inject_failure_after(monkeypatch, ingest, "load_batches", run_ingest)
    assert run_ingest() == [("01", 1), ("02", 1)]
    assert read_audit_log(spark, lake.audit).count() == 14

    february_mtimes = get_file_mtimes(
        f"{lake.stage}/yellow-trip-data/year=2024/month=02"
    )
    upload_trip_file(lake, raw_path(name="supplement"), [make_trip()])
    assert run_ingest() == [("01", 2), ("02", 1)]
    stage_mtimes = get_file_mtimes(lake.stage)
    assert february_mtimes.items() <= stage_mtimes.items()

    run_ingest()
    assert get_file_mtimes(lake.stage) == stage_mtimes
    assert read_audit_log(spark, lake.audit).count() == 21


def test_compaction_preserves_ledger_counts(job, monkeypatch):
    monkeypatch.setattr(ledger, "INCREMENTS_PER_COMPACTION", 2)
    for micro_batch_id, message_id in enumerate([1, 2, 3, 3]):
        write_messages_to_inbox(
            job,
            str(micro_batch_id),
            [(message_id, "2024-02-01", payload(make_s3_record("a")))],
        )
        assert collect_sorted_rows(ledger.update_upload_ledger(job), "messages") == [
            (message_id,)
        ]


def test_file_with_old_mtime_is_ingested_after_newer_files(spark, job, lake):
    write_zone_csv(make_zones_df(spark), lake.zones)
    for count, name in enumerate(["new", "old"], 1):
        upload_trip_file(lake, raw_path(name=name), [make_trip(minutes=count)])
        write_trips_to_inbox(job, name, [make_trip(minutes=count)])
        for path in Path(job.inbox).parent.rglob("old.parquet"):
            os.utime(path, (1e9, 1e9))
        assert collect_sorted_rows(
            ingest.ingest_new_files(spark, lake), "total_trips"
        ) == [(count,)]
        assert trips.update_distinct_trips(job).count() == count


def test_running_stream_ingests_files_as_they_arrive(spark, lake):
    write_zone_csv(make_zones_df(spark), lake.zones)
    upload_trip_file(lake, raw_path(), [make_trip()])
    query = ingest.watch_raw_files(spark, lake, Pace("1 second", 1))
    try:
        query.processAllAvailable()
        february_df = delivery(
            spark, [make_trip("2024-02-05", source_path=raw_path("2024/02"))]
        )
        land_deliveries(spark, {YELLOW.table: february_df}, lake)
        # The first call may return based on a file listing that started before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(StageTable.of(spark, lake).read(), "month") == [
        ("01",),
        ("02",),
    ]


def test_trigger_loads_latest_upload_regardless_of_arrival_order(spark, job, lake):
    write_zone_csv(make_zones_df(spark), lake.zones)
    old_path, new_path, null_route_path = (
        raw_path(name=name) for name in ("old", "new", "useless")
    )
    upload_trip_file(lake, old_path, [make_trip()])
    upload_trip_file(lake, new_path, [make_trip(), make_trip(minutes=3)])
    upload_trip_file(lake, null_route_path, [make_trip(route=(None, None))])
    (Path(lake.raw).parent / old_path).write_text("made unreadable for this test")
    trigger = UploadTrigger(job, lake)

    write_messages_to_inbox(
        job, "first", [(2, "2024-02-02", payload(make_s3_record(new_path)))]
    )
    trigger.update()
    stale_or_invalid_messages = [
        (1, "2024-02-02", payload(make_s3_record(old_path))),
        (2, "2024-02-02", payload(make_s3_record(new_path))),
        (
            3,
            "2024-03-01",
            payload(make_s3_record(raw_path(name="absent")), make_s3_record(old_path)),
        ),
        (4, "2024-03-01", payload(make_s3_record("notes.txt"))),
        (5, "2024-03-01", payload()),
    ]
    write_messages_to_inbox(job, "second", stale_or_invalid_messages)
    assert collect_sorted_rows(trigger.update(), "source_path", "total_trips") == [
        (new_path, 2)
    ]
    assert read_audit_log(spark, lake.audit).count() == 7
    assert collect_sorted_rows(trigger.unusable.read(), "message_id", "reason") == [
        (3, "unknown_file"),
        (4, "no_period"),
        (5, "bad_event"),
    ]

    write_messages_to_inbox(
        job, "third", [(6, "2024-04-01", payload(make_s3_record(null_route_path)))]
    )
    assert trigger.update().isEmpty()
