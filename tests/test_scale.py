"""Scalability tests for query plans, data skew and I/O, which small result checks cannot cover."""

import re

import pytest
from pyspark.sql import functions as F

from farelake.layouts import TRIP_KEY, YELLOW
from farelake.operators import queries
from farelake.operators.components import connected_components
from farelake.operators.duplicates import duplicate_groups, deduplicate_by_key
from farelake.operators.joins import salted_join
from farelake.operators.near_duplicates import near_duplicate_clusters
from farelake.operators.summary import summarise
from farelake.operators.trips import enrich, normalize, with_batch_columns
from farelake.profiling.describe import (
    describe_numeric_columns,
    describe_timestamp_columns,
)
from farelake.quality.metrics import compute_key_statistics
from farelake.quality.monitors import reporting_gaps
from farelake.reports.from_trips import daily_peaks
from farelake.runtime.session import scoped_settings
from farelake.sources import tables
from farelake.streaming.ledger import update_upload_ledger
from farelake.streaming.refunds import update_refund_matches
from farelake.streaming.runner import StreamJob
from farelake.streaming.trips import update_distinct_trips
from tests.odd_rows import payload, make_s3_record
from tests.support import get_file_mtimes, name_of, collect_sorted_rows

NUM_ROWS = 90_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_uses_no_shuffle_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(queries.enrich_trips(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_summary_uses_one_pruned_scan_and_one_shuffle(spark, data_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        trips_df = tables.read_batched_trips(spark, data_dir, [YELLOW])
        plan = get_executed_plan(
            summarise(enrich(trips_df, tables.read_zones(spark, data_dir)))
        )
    (scan,) = re.findall("FileScan.*yellow_trips.*", plan)
    assert "IsNotNull(pulocationid)" in scan and "store_and_fwd_flag" not in scan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("regexp_extract(source_path") == 1


def test_describe_numeric_columns_scans_table_once(spark, data_dir):
    stats_df = describe_numeric_columns(
        tables.read_tables(spark, data_dir, [YELLOW.table])
    )
    stats_df.collect()
    assert (
        get_executed_plan(stats_df).split("== Initial Plan ==")[0].count("FileScan")
        <= 1
    )


@pytest.fixture
def skewed(spark):
    """Return trips from a single file, vendor and route, a third of them duplicates of one trip."""
    trips_df = spark.range(0, NUM_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS step",
        "'yellow_trips' AS table_name",
        "'raw/yellow-trip-data/year=2024/month=01/a.parquet' AS source_path",
        "TIMESTAMP_NTZ '2024-01-05' + INTERVAL '0.5' SECOND * step AS pickup_datetime",
        "pickup_datetime + INTERVAL 1 MINUTE * (step % 50 + 1) AS dropoff_datetime",
        "1 AS vendorid",
        "3 AS pulocationid",
        "2 AS dolocationid",
        "step / 100 AS total_amount",
    )
    return with_batch_columns(normalize(trips_df, "table_name"))


def collect_task_metrics(spark, log_dir, action, *metric_names):
    """Run ``action`` with a dedicated Spark event log and return the named metrics for each task."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "run", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = "".join(path.read_text() for path in log_dir.rglob("events_*"))
    return [
        int(value)
        for name in metric_names
        for value in re.findall(f'"{name}":([0-9]+)', events)
    ]


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(lambda df: compute_key_statistics(df, TRIP_KEY), id="uniqueness"),
        pytest.param(lambda df: duplicate_groups(df, TRIP_KEY), id="duplicate groups"),
        pytest.param(lambda df: deduplicate_by_key(df, TRIP_KEY), id="deduplication"),
        pytest.param(
            lambda df: describe_numeric_columns({"trips": df}), id="number quartiles"
        ),
        pytest.param(
            lambda df: describe_numeric_columns(
                {"ids": df.selectExpr("1e12 + total_amount AS id")}
            ),
            id="quartiles of close ids",
        ),
        pytest.param(
            lambda df: describe_timestamp_columns({"trips": df}), id="time quartiles"
        ),
        pytest.param(daily_peaks, id="peaks"),
        pytest.param(reporting_gaps, id="gaps"),
        pytest.param(
            lambda df: near_duplicate_clusters(df, ["total_amount"]),
            id="near duplicates",
        ),
    ],
)
def test_hot_key_does_not_cause_shuffle_skew(spark, skewed, tmp_path, job):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        records_read = collect_task_metrics(
            spark, tmp_path, lambda: job(skewed).toArrow(), "Total Records Read"
        )
    assert 0 < max(records_read) < NUM_ROWS / 6


def test_duplicate_groups_splits_hot_key_in_shuffle_join(spark, skewed, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    trip_versions_df = skewed.withColumn("tip_amount", F.rand(1))

    def check_duplicate_groups():
        actual = collect_sorted_rows(
            duplicate_groups(trip_versions_df, TRIP_KEY), "copies", "files", "versions"
        )
        assert actual == [(NUM_ROWS // 3, 1, NUM_ROWS // 3)]

    with scoped_settings(spark, settings):
        assert (
            0
            < max(
                collect_task_metrics(
                    spark, tmp_path, check_duplicate_groups, "Total Records Read"
                )
            )
            < NUM_ROWS / 6
        )


@pytest.mark.parametrize("hub", [1, 10**6], ids=["many children", "many parents"])
def test_connected_components_distributes_hub_edges_across_tasks(spark, tmp_path, hub):
    num_edges = 12_000
    edges_df = spark.range(0, 2 * num_edges, 2, 4).selectExpr(
        "id AS source", f"{hub}L AS target"
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def check_components():
        actual = collect_sorted_rows(
            connected_components(edges_df), "node", "component"
        )
        assert actual == sorted(
            (node, 0) for node in [hub, *range(2, 2 * num_edges, 2)]
        )

    with scoped_settings(spark, settings):
        assert (
            0
            < max(
                collect_task_metrics(
                    spark, tmp_path, check_components, "Total Records Read"
                )
            )
            < num_edges / 3
        )


def test_quartiles_of_large_consecutive_ids_are_exact(spark):
    ids_df = spark.range(10**12, 10**12 + 20_001)
    (stats,) = describe_numeric_columns({"ids": ids_df}).collect()
    assert {10**12 + 5_000, 10**12 + 10_000, 10**12 + 15_000} <= set(stats)


def generate_trips_and_messages(spark, start_id, end_id):
    """Generate rows usable as trips (10% refunds) or S3 upload events; 100,000 ids cover ten days."""
    return spark.range(start_id, end_id).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 8 SECOND * id AS sent_at",
        "id AS message_id",
        f"replace('{payload(make_s3_record('KEY'))}', 'KEY', string(id)) AS payload",
        "sent_at AS tpep_pickup_datetime",
        "sent_at AS tpep_dropoff_datetime",
        "id % 7 AS pulocationid",
        "id % 5 AS dolocationid",
        "if(id % 10 = 0, -9D, 9D) AS total_amount",
    )


@pytest.mark.parametrize(
    "update, table, rows",
    [
        (update_distinct_trips, YELLOW.table, 100_050),
        (update_refund_matches, YELLOW.table, 10_005),
        (update_upload_ledger, tables.UPLOAD_TABLE, 100_050),
    ],
    ids=name_of,
)
def test_incremental_update_io_scales_with_increment_size(
    spark, tmp_path, update, table, rows
):
    job = StreamJob(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    generate_trips_and_messages(spark, 0, 100_000).write.parquet(
        f"{job.inbox}/{table}/history"
    )
    update(job)
    generate_trips_and_messages(spark, 99_950, 100_050).write.parquet(
        f"{job.inbox}/{table}/increment"
    )
    unaffected_files = {
        p: p.read_bytes()
        for p in get_file_mtimes(job.home)
        if "day=2024-01-0" in str(p)
    }
    assert len(unaffected_files) >= 9
    for path in unaffected_files:
        path.write_text("made unreadable for this test")

    write_metrics = ["Shuffle Records Written", "Records Written"]
    assert (
        0
        < sum(
            collect_task_metrics(spark, tmp_path, lambda: update(job), *write_metrics)
        )
        < 5_000
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert update(job).count() == rows


def measure_large_increment_rows_read(spark, base_dir, update, expected_count):
    """Return the records read to add 20,000 trips, half already in a 20,000-trip history."""
    job = StreamJob(spark, f"{base_dir}/inbox", f"{base_dir}/job")
    generate_trips_and_messages(spark, 0, 20_000).write.parquet(
        f"{job.inbox}/{YELLOW.table}/history"
    )
    update(job)
    generate_trips_and_messages(spark, 10_000, 30_000).write.parquet(
        f"{job.inbox}/{YELLOW.table}/increment"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        records_read = sum(
            collect_task_metrics(spark, base_dir, lambda: update(job), "Records Read")
        )
    assert update(job).count() == expected_count
    return records_read


def test_large_increment_is_deduplicated_without_hash_lookup_table(spark, tmp_path):
    assert (
        measure_large_increment_rows_read(
            spark, tmp_path, update_distinct_trips, 30_000
        )
        <= 60_000
    )


def test_refund_matching_reads_unrefunded_charges_only_to_store_them(spark, tmp_path):
    assert (
        measure_large_increment_rows_read(spark, tmp_path, update_refund_matches, 3_000)
        < 80_000
    )


def test_small_increment_avoids_full_scan_of_refund_matches(spark, tmp_path):
    job = StreamJob(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    generate_trips_and_messages(spark, 0, 50_000).write.parquet(
        f"{job.inbox}/{YELLOW.table}/history"
    )
    update_refund_matches(job)
    generate_trips_and_messages(spark, 90_000, 90_100).coalesce(1).write.parquet(
        f"{job.inbox}/{YELLOW.table}/small"
    )
    records_read = collect_task_metrics(
        spark, tmp_path, lambda: update_refund_matches(job), "Records Read"
    )
    assert 0 < sum(records_read) < 1_000


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 9, 3)) AS key"
    )
    lookup_df = spark.range(6).selectExpr("id AS key", "id * 10 AS value")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        actual = collect_sorted_rows(joined_df, "id", "value", F.spark_partition_id())
    assert [row[:2] for row in actual] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert len({partition_id for _, value, partition_id in actual if value == 0}) >= 4
