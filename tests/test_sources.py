import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch
from farelake.layouts import GREEN, YELLOW
from farelake.runtime import files
from farelake.runtime.session import collect_bounded
from farelake.runtime.workspace import create_workspace
from farelake.sources.lake import scratch_lake
from farelake.sources.raw import (
    compute_control_totals,
    find_misfiled_paths,
    read_raw_layout,
    read_raw_trips,
)
from farelake.sources.stage import StageTable
from farelake.sources.stored import StoredTable
from farelake.sources.zones import read_zone_csv, write_zone_csv
from tests.support import (
    at,
    get_file_mtimes,
    make_df,
    raw_path,
    collect_sorted_rows,
    make_trip,
    write_parquet_file,
    make_zones_df,
)


def summary(spark, rows, **extra_columns):
    batch_schema = dict.fromkeys(BATCH_COLUMNS, "string")
    return make_df(spark, rows, **batch_schema, total_trips="bigint", **extra_columns)


def make_counters_df(spark, rows):
    return make_df(spark, rows, part="string", key="string", n="bigint")


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("part", "key").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "t"), "part string, key string, n bigint", ["part"]
    )


@pytest.mark.parametrize(
    "value", ["green-trip-data", "", "..", "_hidden", "a/b=c%20[d]*", "港"]
)
def test_folder_name_encoding_is_reversible_and_path_safe(value):
    name = files.encode_folder_name(value)
    assert files.decode_folder_name(name) == value
    assert name and "/" not in name and name[0] not in "._"


def test_workspace_is_created_in_checkpoint_dir(spark):
    workspace = Path(create_workspace(spark, "test"))
    assert workspace.is_dir()
    assert workspace.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), "things", limit=2)


def test_raw_reader_derives_batch_and_source_path_from_file_location(spark, lake):
    root = Path(lake.raw).parent
    paths = [raw_path("2024/03", "a (1)+b", GREEN), raw_path("2024/1", layout=GREEN)]
    columns = {
        name: dtype for name, dtype in GREEN.columns.items() if name != "source_path"
    }
    for path in paths:
        write_parquet_file(root / path, columns, [make_trip(layout=GREEN)])
    trips_df = read_raw_trips(spark, lake.raw)
    assert collect_sorted_rows(
        trips_df, *BATCH_COLUMNS, "source_path", "pickup_datetime"
    ) == [("green-trip-data", "2024", "03", paths[0], at("2024-01-05 10:00"))]
    assert collect_sorted_rows(find_misfiled_paths(spark, lake)) == [(paths[1],)]


def test_raw_reader_handles_schema_drift_within_a_month(spark, lake):
    partition_dir = Path(lake.raw, "yellow-trip-data/year=2024/month=01")
    partition_dir.mkdir(parents=True)
    variants = {
        "plain": {"vendorid": [1], "pulocationid": [9], "congestion_surcharge": [2.5]},
        "text [old]": {"VENDORID": ["2", "n/a"], "PULocationID": ["100.0", " 7"]},
        "narrow": {
            "VendorID": pa.array([1], pa.int32()),
            "Passenger_Count": [3],
            "new": ["x"],
        },
    }
    for name, columns in variants.items():
        pq.write_table(pa.table(columns), partition_dir / f"{name}.parquet")
    raw_df = read_raw_layout(spark, lake.raw, YELLOW)
    assert dict(raw_df.drop(*BATCH_COLUMNS).dtypes) == YELLOW.columns
    assert collect_sorted_rows(compute_control_totals(raw_df)) == [
        ("yellow-trip-data", "2024", "01", 4, 3, 100, 3.0, 1)
    ]


@pytest.mark.parametrize("int96", [False, True])
def test_utc_timestamps_preserve_wall_clock_time(spark, lake, int96):
    partition_dir = Path(lake.raw, "yellow-trip-data/year=2024/month=01")
    partition_dir.mkdir(parents=True)
    Path(lake.raw, "green-trip-data/year=2024/month=01").mkdir(parents=True)
    timestamps = pa.array([at("2024-01-05 10:00")], pa.timestamp("us", "UTC"))
    table = pa.table({"tpep_pickup_datetime": timestamps})
    pq.write_table(
        table, partition_dir / "a.parquet", use_deprecated_int96_timestamps=int96
    )
    actual = collect_sorted_rows(read_raw_trips(spark, lake.raw), "pickup_datetime")
    assert actual == [(at("2024-01-05 10:00"),)]


def test_scratch_lake_drops_catalog_table_on_exit(spark):
    with scratch_lake(spark) as lake:
        StageTable.of(spark, lake).replace(summary(spark, [("green", "2024", "01", 5)]))
        assert spark.catalog.tableExists(lake.table)
    assert not spark.catalog.tableExists(lake.table)


def test_replace_registers_only_its_own_partitions_in_existing_table(spark, lake):
    stage = StageTable.of(spark, lake)
    stage.ensure_registered()
    stage.write(summary(spark, [("green", "2024", "01", 5)]))
    stage.replace(summary(spark, [("", "2024", "02", 7)]))
    assert collect_sorted_rows(stage.read(), "month") == [("02",)]
    assert collect_sorted_rows(
        stage.read_batch(Batch("", "2024", "02")), "total_trips"
    ) == [(7,)]


def test_zone_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(b'"Borough","LocationID"\r\n"N/A",007\r\n,tbd\r\n')
    zones_df = read_zone_csv(spark, str(path))
    assert collect_sorted_rows(zones_df, "locationid", "borough") == [
        ("007", "N/A"),
        ("tbd", None),
    ]


def test_zone_csv_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(7)
    alphabet = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "#",
        "'",
        "a",
        "\u0301",
        "\ufeff",
        "\0",
    ]

    def make_random_string():
        return (
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    zones_df = make_zones_df(
        spark,
        [
            (
                make_random_string(),
                make_random_string(),
                make_random_string(),
                make_random_string(),
            )
            for _ in range(2000)
        ],
    )
    write_zone_csv(zones_df, str(tmp_path / "zones"))
    assert collect_sorted_rows(
        read_zone_csv(spark, str(tmp_path / "zones"))
    ) == collect_sorted_rows(zones_df)


def test_register_adds_partitions_and_columns_without_rewriting_files(spark, lake):
    stage = StageTable.of(spark, lake)
    stage.write(summary(spark, [("green", "2023", "12", 5)]))
    stage.register()
    original_mtimes = get_file_mtimes(lake.stage)
    assert [pq.read_schema(path).names for path in original_mtimes] == [["total_trips"]]

    stage.write(summary(spark, [("green", "2024", "01", 7, 0.5)], avg_extra="double"))
    assert stage.read().count() == 1
    for _ in range(2):
        stage.register()
        assert collect_sorted_rows(stage.inventory("avg_extra", "filled")) == [
            ("green", "2023", "12", 1, 5, 0),
            ("green", "2024", "01", 1, 7, 1),
        ]
    assert original_mtimes.items() <= get_file_mtimes(lake.stage).items()


def test_single_batch_query_prunes_other_partitions(spark, lake):
    stage = StageTable.of(spark, lake)
    stage.replace(
        summary(spark, [("green", "2024", "01", 5), ("green", "2024", "02", 7)])
    )
    for path in get_file_mtimes(f"{lake.stage}/green/year=2024/month=02"):
        path.write_text("made unreadable for this test")
    assert collect_sorted_rows(
        spark.sql(f"SELECT total_trips FROM {lake.table} WHERE month = '01'")
    ) == [(5,)]


def test_empty_vehicle_type_can_be_stored_and_cleared(spark, lake):
    stage = StageTable.of(spark, lake)
    stage.replace(summary(spark, [("", "2024", "01", 5)]))
    assert collect_sorted_rows(stage.read()) == [("", "2024", "01", 5)]
    stage.replace(summary(spark, []), [Batch("", "2024", "01")])
    assert stage.read().isEmpty()


def test_replace_rejects_table_registered_at_another_location(spark, lake, tmp_path):
    summary_df = summary(spark, [("green", "2024", "01", 5)])
    StageTable.of(spark, lake).replace(summary_df)
    with pytest.raises(ValueError, match="lies at"):
        StageTable(spark, str(tmp_path / "elsewhere"), lake.table).replace(summary_df)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    key_columns = ["part", "key"]
    table.upsert(
        make_counters_df(spark, [("a", None, 1), ("a", "x", 1), ("b", "x", 1)]),
        key_columns,
        0,
    )
    original_mtimes = get_file_mtimes(f"{table.path}/part=b")
    table.upsert(
        make_counters_df(spark, [("a", None, 5), ("c", "x", 1)]), key_columns, 1
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", "x", 1),
        ("a", None, 5),
        ("b", "x", 1),
        ("c", "x", 1),
    ]
    assert get_file_mtimes(f"{table.path}/part=b") == original_mtimes


def test_append_distinct_reads_only_affected_partitions(spark, table):
    table.append(make_counters_df(spark, [("a", "x", 1), ("b", "x", 1)]))
    for path in get_file_mtimes(f"{table.path}/part=b"):
        path.write_text("made unreadable for this test")
    table.append_distinct(
        make_counters_df(spark, [("a", "x", 1), ("a", None, 2), ("a", None, 2)])
    )
    assert collect_sorted_rows(table.read().filter("part = 'a'")) == [
        ("a", "x", 1),
        ("a", None, 2),
    ]


def test_merge_is_idempotent_per_version(spark, table):
    for version in (0, 1, 1):
        table.merge(make_counters_df(spark, [("a", "x", 1)]), add_up, version)
    assert collect_sorted_rows(table.read()) == [("a", "x", 2)]


def test_merge_recovers_from_failed_overwrite_without_data_loss(
    spark, table, monkeypatch
):
    table.merge(make_counters_df(spark, [("a", "x", 1), ("a", "y", 1)]), add_up, 0)

    def corrupt_files_and_fail(self, df):
        for path in get_file_mtimes(self.path):
            path.write_text("made unreadable for this test")
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "_overwrite", corrupt_files_and_fail)
        table.merge(make_counters_df(spark, [("a", "x", 1)]), add_up, 1)
    table.merge(make_counters_df(spark, [("a", "x", 1)]), add_up, 1)
    assert collect_sorted_rows(table.read()) == [("a", "x", 2), ("a", "y", 1)]
