"""Test that larger inputs increase the number of tasks rather than the size of each task."""

import pytest

from farelake.layouts import YELLOW
from farelake.operators.duplicates import duplicate_groups
from farelake.operators.trips import enrich
from farelake.plans.landing import land_deliveries
from farelake.plans.monthly import run_file_etl
from farelake.quality.history import MetricHistory
from farelake.quality.suites import validate_batches
from farelake.runtime import task_memory
from farelake.runtime.session import scoped_settings
from farelake.sources.lake import Lake
from farelake.sources.raw import read_raw_trips
from farelake.sources.zones import write_zone_csv
from farelake.streaming.replay import replay
from farelake.streaming.runner import StreamJob
from farelake.streaming.trips import update_distinct_trips
from tests.support import raw_path, collect_sorted_rows, make_zones_df
from tests.test_scale import collect_task_metrics

SCAN_BYTES, SHUFFLE_BYTES = task_memory.TASK_SIZE_SETTINGS
NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def busy_cluster(spark):
    """Use Spark's default file writers and stop it from splitting work to fill idle cores."""
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def in_miniature(monkeypatch):
    """Scale down task size limits so that ``NUM_ROWS`` trips behave like a large table."""
    monkeypatch.setitem(task_memory.TASK_SIZE_SETTINGS, SCAN_BYTES, 64 << 10)
    monkeypatch.setitem(task_memory.TASK_SIZE_SETTINGS, SHUFFLE_BYTES, 32 << 10)
    monkeypatch.setattr(task_memory, "ROW_GROUP_BYTES", 32 << 10)


def measure_max_rows_per_task(spark, log_dir, action):
    return max(
        collect_task_metrics(
            spark, log_dir, action, "Records Read", "Total Records Read"
        )
    )


def distinct_trips(spark, num_rows, file_name="trips"):
    """Return a single-partition DataFrame of distinct trips with the same source file and date."""
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-05' + INTERVAL '0.1' SECOND * id"
    overrides = {
        "source_path": f"'{raw_path(name=file_name)}'",
        **dict.fromkeys(YELLOW.key[:2], timestamp_expr),
    }
    select_exprs = [
        f"CAST({overrides.get(column, 2)} AS {dtype}) {column}"
        for column, dtype in YELLOW.columns.items()
    ]
    return spark.range(0, num_rows, numPartitions=1).selectExpr(*select_exprs)


def measure_memory_growth(spark, tmp_path_factory, job):
    """Return the growth in ``job``'s peak task memory, in bytes, from 10 rows to 120 MB uncompressed."""

    def measure_peak_memory(num_rows):
        trips_df = distinct_trips(spark, num_rows, "x" * 2000)
        log_dir = tmp_path_factory.mktemp("log")
        return max(
            collect_task_metrics(
                spark, log_dir, lambda: job(trips_df), "Peak Execution Memory"
            )
        )

    return measure_peak_memory(NUM_ROWS) - measure_peak_memory(10)


def test_landing_does_not_buffer_rows_in_task_memory(spark, tmp_path_factory):
    def land_trips(trips_df):
        land_deliveries(
            spark, {YELLOW.table: trips_df}, Lake.at(tmp_path_factory.mktemp("lake"))
        )

    assert measure_memory_growth(spark, tmp_path_factory, land_trips) < 10 << 20


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(0, 500, 1, 1).selectExpr(
        "id", f"id % {task_memory.MAX_OPEN_FILES + 5} AS key"
    )
    task_memory.write_partitioned(df, "key", f"{tmp_path}/rows")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows")
    ) == collect_sorted_rows(df)


def test_overlapping_contexts_keep_smaller_limits_and_restore_session_config(spark):
    def get_limits():
        return spark.conf.get(SCAN_BYTES), spark.conf.get(SHUFFLE_BYTES)

    with scoped_settings(spark, {SCAN_BYTES: "1g", SHUFFLE_BYTES: "1m"}):
        original_limits = get_limits()
        first_context = task_memory.limit_task_size(spark)
        second_context = task_memory.limit_task_size(spark)
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert get_limits() == (str(32 << 20), str(1 << 20))
        assert get_limits() == original_limits


def test_large_file_is_validated_in_small_tasks(spark, lake, tmp_path, in_miniature):
    land_deliveries(spark, {YELLOW.table: distinct_trips(spark, NUM_ROWS)}, lake)
    write_zone_csv(make_zones_df(spark), lake.zones)

    def run_etl():
        assert (
            run_file_etl(spark, lake, *raw_path().rsplit("/", 1)).row_counts["raw"]
            == NUM_ROWS
        )

    shuffle_record_counts = collect_task_metrics(
        spark, tmp_path, run_etl, "Shuffle Records Written", "Total Records Read"
    )
    assert max(shuffle_record_counts) < NUM_ROWS / 4


def test_etl_tasks_stay_small_with_few_shuffle_partitions(
    spark, lake, tmp_path, in_miniature
):
    land_deliveries(spark, {YELLOW.table: distinct_trips(spark, NUM_ROWS)}, lake)
    write_zone_csv(make_zones_df(spark), lake.zones)

    def run_etl():
        assert (
            run_file_etl(spark, lake, *raw_path().rsplit("/", 1)).row_counts["raw"]
            == NUM_ROWS
        )

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            max(collect_task_metrics(spark, tmp_path, run_etl, "Total Records Read"))
            < NUM_ROWS / 4
        )


def test_standalone_validation_finds_duplicates_across_small_tasks(
    spark, lake, tmp_path, in_miniature
):
    delivered_df = distinct_trips(spark, NUM_ROWS).union(
        distinct_trips(spark, NUM_ROWS // 4, "copies")
    )
    land_deliveries(spark, {YELLOW.table: delivered_df}, lake)
    trips_df = read_raw_trips(spark, lake.raw)

    def validate():
        validation_df = validate_batches(
            enrich(trips_df, make_zones_df(spark)), trips_df
        )
        assert ("unique_trip", 0.6) in collect_sorted_rows(
            validation_df, "constraint_name", "metric"
        )

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert measure_max_rows_per_task(spark, tmp_path, validate) < NUM_ROWS / 4


def test_overlapping_contexts_use_largest_shuffle_partition_count(
    spark, tmp_path, in_miniature
):
    def get_initial_partitions():
        return spark.conf.get(task_memory.INITIAL_PARTITIONS_SETTING, None)

    distinct_trips(spark, NUM_ROWS).write.parquet(f"{tmp_path}/trips")
    large_df = spark.read.parquet(f"{tmp_path}/trips")
    unknown_size_df = spark.createDataFrame(spark.range(1).rdd)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        with task_memory.small_tasks_for(unknown_size_df):
            assert get_initial_partitions() == "2"
            with task_memory.small_tasks_for(large_df), task_memory.small_tasks_for(
                unknown_size_df
            ):
                assert (
                    int(get_initial_partitions()) >= large_df.rdd.getNumPartitions() > 2
                )
        assert get_initial_partitions() is None


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_duplicate_groups_does_not_buffer_unique_rows(
    spark, tmp_path_factory, broadcast_limit
):
    def find_duplicates(trips_df):
        with_duplicate_df = trips_df.union(distinct_trips(spark, 1, "copy"))
        assert collect_sorted_rows(
            duplicate_groups(with_duplicate_df, YELLOW.key), "copies", "files"
        ) == [(2, 2)]

    # Key hashes are held in memory, and Spark allocates a full memory page for them.
    page_size = spark.sparkContext._jsc.sc().env().memoryManager().pageSizeBytes()
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert measure_memory_growth(
            spark, tmp_path_factory, find_duplicates
        ) < page_size + (10 << 20)


def test_fully_duplicated_table_is_grouped_in_small_tasks(
    spark, tmp_path, in_miniature
):
    duplicated_df = distinct_trips(spark, NUM_ROWS).union(
        distinct_trips(spark, NUM_ROWS, "copies")
    )
    duplicated_df.repartition(24).write.parquet(f"{tmp_path}/trips")

    def find_duplicates():
        assert (
            duplicate_groups(
                spark.read.parquet(f"{tmp_path}/trips"), YELLOW.key
            ).count()
            == NUM_ROWS
        )

    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        assert (
            max(
                collect_task_metrics(
                    spark, tmp_path, find_duplicates, "Total Records Read"
                )
            )
            < NUM_ROWS / 4
        )


def test_splitting_into_micro_batches_does_not_buffer_rows_in_task_memory(
    spark, tmp_path_factory
):
    def replay_trips(trips_df):
        replay(spark, {YELLOW.table: trips_df}, lambda _job: trips_df)

    assert measure_memory_growth(spark, tmp_path_factory, replay_trips) < 10 << 20


def test_large_micro_batch_is_deduplicated_in_small_tasks(
    spark, tmp_path, in_miniature
):
    job = StreamJob(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    distinct_trips(spark, NUM_ROWS).repartition(12).write.parquet(
        f"{job.inbox}/{YELLOW.table}/first"
    )
    assert (
        measure_max_rows_per_task(spark, tmp_path, lambda: update_distinct_trips(job))
        < NUM_ROWS / 4
    )
    assert update_distinct_trips(job).count() == NUM_ROWS


def test_deduplication_against_large_history_runs_in_small_tasks(
    spark, tmp_path, in_miniature
):
    job = StreamJob(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    distinct_trips(spark, NUM_ROWS).repartition(12).write.parquet(
        f"{job.inbox}/{YELLOW.table}/first"
    )
    update_distinct_trips(job)
    distinct_trips(spark, NUM_ROWS // 10).write.parquet(
        f"{job.inbox}/{YELLOW.table}/copies"
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        assert (
            measure_max_rows_per_task(
                spark, tmp_path, lambda: update_distinct_trips(job)
            )
            < NUM_ROWS / 4
        )
    assert update_distinct_trips(job).count() == NUM_ROWS


def test_large_batch_is_added_to_metric_history_in_small_tasks(
    spark, lake, tmp_path, in_miniature
):
    batches = land_deliveries(
        spark, {YELLOW.table: distinct_trips(spark, NUM_ROWS)}, lake
    )
    history = MetricHistory(spark, f"{lake.live}/history")
    max_rows = measure_max_rows_per_task(
        spark, tmp_path, lambda: history.add_raw_batches(lake.raw, batches)
    )
    assert max_rows < NUM_ROWS / 4
    assert collect_sorted_rows(history.read(), "row_count", "uniqueness") == [
        (NUM_ROWS, 1.0)
    ]
