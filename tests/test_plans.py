import logging
from dataclasses import replace
from pathlib import Path

import pytest

from farelake.functions.batches import Batch
from farelake.layouts import GREEN, YELLOW
from farelake.operators.summary import summarise
from farelake.operators.trips import enrich
from farelake.plans import cleaning, queries
from farelake.plans.backfill import backfill
from farelake.plans.gate import publish_if_valid
from farelake.plans.landing import land_deliveries, landed_files
from farelake.plans.late_trips import PickupMonthTotals, compute_delivery_totals
from farelake.plans.monthly import rerun_month, run_file_etl, run_monthly_etl
from farelake.plans.restate import restate
from farelake.quality.history import MetricHistory
from farelake.quality.records import read_audit_log, read_quality_report
from farelake.sources.raw import read_raw_trips
from farelake.sources.stage import StageTable
from farelake.sources.stored import StoredTable
from farelake.sources.zones import write_zone_csv
from tests.support import (
    assert_matches_reference_sql,
    make_batched_trips_df,
    get_file_mtimes,
    delivery,
    name_of,
    raw_path,
    collect_sorted_rows,
    make_trip,
    make_zones_df,
)

JANUARY = Batch("yellow-trip-data", "2024", "01")
FEBRUARY = Batch("yellow-trip-data", "2024", "02")


def make_february_trip(**overrides):
    return make_trip("2024-02-05 10:00", source_path=raw_path("2024/02"), **overrides)


def land(spark, lake, rows):
    return land_deliveries(spark, {YELLOW.table: delivery(spark, rows)}, lake)


def collect_trips_per_month(spark, lake):
    return collect_sorted_rows(
        StageTable.of(spark, lake).read(), "month", "puborough", "total_trips"
    )


@pytest.fixture
def landed(spark, lake):
    write_zone_csv(make_zones_df(spark), lake.zones)
    rows = [
        make_trip(),
        make_trip(route=(1, 2)),
        make_trip(route=(None, 2)),
        make_february_trip(),
    ]
    land(
        spark,
        lake,
        [*rows, make_trip(source_path="raw/yellow-trip-data/unsorted/rest.parquet")],
    )
    return lake


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.land_raw_trip_files, "plans/landed_files"),
        (queries.monthly_trip_etl, "plans/metered_summary"),
        (queries.single_file_etl, "plans/file_runs"),
        (queries.backfill_all_vehicle_types, "plans/summary_of_all_types"),
        (queries.gate_stage_on_quality, "plans/gate_decisions"),
        (queries.reconcile_stage_with_trips, "plans/stage_reconciliation"),
        (queries.restate_after_zone_change, "plans/summary_changes"),
        (queries.merge_late_trips, "plans/pickup_month_totals"),
        (queries.quarantine_dropped_trips, "plans/dropped_trips"),
        (queries.deduplicate_trips, "plans/surviving_trips"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def test_repeated_landing_adds_only_new_files(spark, lake):
    initial_rows = [make_trip(), make_trip(), make_trip(source_path="misfiled.parquet")]
    assert land(spark, lake, initial_rows) == [JANUARY]
    initial_mtimes = get_file_mtimes(lake.raw)
    land(spark, lake, [*initial_rows, make_trip(source_path=raw_path(name="more"))])
    assert initial_mtimes.items() <= get_file_mtimes(lake.raw).items()
    assert collect_sorted_rows(
        landed_files(spark, lake), "source_path", "status", "row_count"
    ) == [
        ("misfiled.parquet", "rejected", 1),
        (raw_path(name="more"), "landed", 1),
        (raw_path(), "landed", 2),
    ]
    stored_df = spark.read.parquet(f"{lake.raw}/yellow-trip-data/year=2024/month=01")
    assert stored_df.drop("delivery").dtypes == list(YELLOW.columns.items())


def test_partial_interrupted_or_corrected_delivery_is_reingested(
    spark, lake, monkeypatch
):
    def fail_append(*_):
        raise OSError("lost")

    land(spark, lake, [make_trip()] * 4)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "append", fail_append)
        land(spark, lake, [make_trip()] * 10)
    for miles in (2.0, 3.0):
        land(spark, lake, [make_trip(trip_distance=miles)] * 10)
        assert (
            collect_sorted_rows(read_raw_trips(spark, lake.raw), "trip_distance")
            == [(miles,)] * 10
        )


def test_tables_sharing_a_source_path_are_counted_separately(spark, lake):
    paths = ["raw/unsorted/x.parquet", raw_path()]
    tables = {
        layout.table: delivery(
            spark,
            [make_trip(layout=layout, source_path=path) for path in paths] * n,
            layout,
        )
        for layout, n in [(YELLOW, 2), (GREEN, 3)]
    }
    land_deliveries(spark, tables, lake)
    assert collect_sorted_rows(
        landed_files(spark, lake), "table_name", "source_path", "row_count"
    ) == [
        *(("green_trips", path, 3) for path in paths),
        *(("yellow_trips", path, 2) for path in paths),
    ]


def test_file_etl_reads_only_target_file_and_rejects_invalid_paths(spark, landed):
    for path in get_file_mtimes(f"{landed.raw}/yellow-trip-data"):
        path.write_text("made unreadable for this test")
    land(spark, landed, [make_trip(source_path=raw_path(name="new"))])
    partition_dir = raw_path().rpartition("/")[0]
    with pytest.raises(ValueError, match="no period"):
        run_file_etl(spark, landed, "raw/yellow-trip-data/unsorted", "rest.parquet")
    with pytest.raises(FileNotFoundError):
        run_file_etl(spark, landed, partition_dir, "absent.parquet")
    assert not Path(landed.stage).exists() and not Path(landed.audit).exists()

    assert (
        run_file_etl(spark, landed, partition_dir, "new.parquet").row_counts["raw"] == 1
    )
    assert collect_trips_per_month(spark, landed) == [("01", "Manhattan", 1)]
    assert read_audit_log(spark, landed.audit).count() == 7


def test_metric_history_adds_month_without_rereading_earlier_files(spark, lake):
    land(
        spark,
        lake,
        [make_trip(), make_trip(source_path=raw_path("2024/02")), make_february_trip()],
    )
    history = MetricHistory(spark, lake.live)
    history.add_raw_batches(lake.raw, [JANUARY])
    for path in get_file_mtimes(f"{lake.raw}/yellow-trip-data/year=2024/month=01"):
        path.write_text("made unreadable for this test")
    history.add_raw_batches(lake.raw, [FEBRUARY])
    assert collect_sorted_rows(history.read(), "row_count", "uniqueness") == [
        (1, 1.0),
        (3, 1 / 3),
    ]


def test_monthly_etl_writes_logs_reports_and_audit_entries(spark, landed, caplog):
    with caplog.at_level(logging.INFO, "farelake"):
        result = run_monthly_etl(spark, landed, [JANUARY])
    assert result.statuses == {JANUARY: "Success"}
    assert result.row_counts == dict(
        zones=5, raw=3, filtered=2, with_duration=2, joined=2, aggregated=2
    )
    assert "step filtered: 2 rows" in caplog.text
    assert collect_trips_per_month(spark, landed) == [
        ("01", "EWR", 1),
        ("01", "Manhattan", 1),
    ]
    assert read_quality_report(spark, landed.quality_reports).count() == 7
    assert read_audit_log(spark, landed.audit).count() == 7
    assert collect_sorted_rows(
        spark.read.csv(landed.misfiled_report, header=True), "source_path"
    ) == [("raw/yellow-trip-data/unsorted/rest.parquet",)]


def test_rerun_overwrites_or_drops_only_target_partition(spark, landed, tmp_path):
    run_monthly_etl(spark, landed)
    february_dir = Path(landed.stage, "yellow-trip-data/year=2024/month=02")
    february_mtimes = get_file_mtimes(february_dir)
    corrected_lake = replace(landed, raw=str(tmp_path / "corrections"))
    land(spark, corrected_lake, [make_trip(), make_trip()])

    assert rerun_month(spark, corrected_lake, *JANUARY).statuses == {JANUARY: "Warning"}
    assert collect_trips_per_month(spark, landed) == [
        ("01", "Manhattan", 2),
        ("02", "Manhattan", 1),
    ]
    assert get_file_mtimes(february_dir) == february_mtimes

    for _ in range(2):
        assert rerun_month(spark, corrected_lake, *FEBRUARY).statuses == {
            FEBRUARY: "Error"
        }
    assert collect_trips_per_month(spark, landed) == [("01", "Manhattan", 2)]
    assert not february_dir.exists()
    assert spark.sql(f"SHOW PARTITIONS {landed.table}").count() == 1


def test_rerun_raises_when_raw_directory_is_missing(spark, lake):
    with pytest.raises(FileNotFoundError):
        rerun_month(spark, lake, *JANUARY)


def test_backfill_skips_completed_batches_and_retries_incomplete_ones(
    spark, landed, monkeypatch
):
    assert backfill(spark, landed, stop_after=1) == [JANUARY]
    january_mtimes = get_file_mtimes(landed.stage)
    original_append = StoredTable.append

    def fail_on_progress_write(self, df):
        if self.path.startswith(landed.progress):
            raise OSError("lost")
        original_append(self, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "append", fail_on_progress_write)
        backfill(spark, landed)
    assert backfill(spark, landed) == [FEBRUARY]
    assert backfill(spark, landed) == []
    assert len(collect_trips_per_month(spark, landed)) == 3
    assert january_mtimes.items() <= get_file_mtimes(landed.stage).items()
    assert read_audit_log(spark, landed.audit).count() == 14


def test_quality_gate_holds_invalid_batch_until_corrected(spark, lake):
    def run_quality_gate(rows):
        trips_df = make_batched_trips_df(spark, rows)
        decisions_df = publish_if_valid(
            enrich(trips_df, make_zones_df(spark)), trips_df, lake
        )
        return collect_sorted_rows(
            decisions_df, "month", "lowest_metric", "decision", "visible_trips"
        )

    decisions = run_quality_gate(
        [make_trip(), make_february_trip(), make_february_trip()]
    )
    assert decisions == [("01", 1.0, "published", 1), ("02", 0.0, "held", 0)]
    assert collect_sorted_rows(
        spark.table(f"{lake.table}_held"), "month", "total_trips"
    ) == [("02", 2)]
    assert run_quality_gate([make_february_trip()]) == [("02", 1.0, "published", 1)]
    assert spark.table(f"{lake.table}_held").isEmpty()


def test_restate_persists_updated_summary(spark, lake):
    trips_df = make_batched_trips_df(
        spark, [make_trip(), make_trip(route=(1, 2), total_amount=20.0)]
    )
    stage = StageTable.of(spark, lake)
    stage.replace(summarise(enrich(trips_df, make_zones_df(spark))))
    updated_zones_df = make_zones_df(
        spark, [("1", "Manhattan"), ("2", "Queens"), ("3", "Manhattan")]
    )
    changes = collect_sorted_rows(
        restate(stage, trips_df, updated_zones_df), "puborough", "change_kind"
    )
    assert changes == [("EWR", "removed"), ("Manhattan", "changed")]
    assert collect_sorted_rows(stage.read()) == collect_sorted_rows(
        summarise(enrich(trips_df, updated_zones_df))
    )


def test_late_delivery_merge_is_order_independent_and_idempotent(spark, tmp_path):
    rows = [
        make_trip(),
        make_february_trip(),
        make_trip(source_path=raw_path("2024/02")),
    ]
    delivery_totals_df = compute_delivery_totals(
        make_batched_trips_df(spark, rows), make_zones_df(spark)
    )
    totals = PickupMonthTotals(spark, str(tmp_path / "totals"))
    totals.merge(delivery_totals_df, "2024-02")
    february_mtimes = get_file_mtimes(tmp_path / "totals/pickup_month=2024-02")
    totals.merge(delivery_totals_df, "2024-01")
    assert get_file_mtimes(tmp_path / "totals/pickup_month=2024-02") == february_mtimes
    totals.merge(delivery_totals_df, "2024-02")
    assert collect_sorted_rows(
        totals.read(), "pickup_month", "trips", "late_trips", "total_trip_distance"
    ) == [
        ("2024-01", 2, 1, 4.0),
        ("2024-02", 1, 0, 2.0),
    ]


def test_cleaning_jobs_preserve_all_columns(spark, tmp_path):
    invalid_trip = make_trip(route=(None, 2))
    trips_df = delivery(spark, [make_trip(), make_trip(), invalid_trip])
    quarantined_df = cleaning.quarantine(trips_df, YELLOW, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df) == [
        (*invalid_trip.values(), "null_location")
    ]
    deduped_df = cleaning.deduplicate(trips_df, YELLOW, str(tmp_path / "clean"))
    assert collect_sorted_rows(deduped_df) == [(*make_trip().values(), 1)]
    incomplete_df = spark.read.parquet(str(tmp_path / "clean/yellow_trips_incomplete"))
    assert collect_sorted_rows(incomplete_df) == [tuple(invalid_trip.values())]
