import uuid

import pytest

from farelake.cli import available_queries, main
from farelake.layouts import YELLOW
from tests.support import (
    assert_matches_reference_sql,
    raw_path,
    collect_sorted_rows,
    make_trip,
    write_parquet_file,
)


def test_land_etl_and_report_end_to_end(spark, data_dir, duck, tmp_path):
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--table",
        f"summary_{uuid.uuid4().hex}",
    ]
    main(
        [
            "land",
            *lake_args,
            "--data",
            data_dir,
            "--tables",
            "yellow_trips",
            "green_trips",
        ]
    )
    main(["etl", *lake_args, "--run-time", "2024-05-01T06:00:00Z"])
    main(["report", "trips", *lake_args, "--output", str(tmp_path / "report")])
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "report")), duck, "reports/trips_by_month"
    )


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("gate --minimum 1", "decision", "published"),
        ("stream hourly-pickups --inbox {root}/inbox", "pickup_borough", "Bronx"),
    ],
)
def test_commands_run_on_raw_files(spark, tmp_path, command, column, expected):
    for path in (raw_path(), "inbox/yellow_trips/first.parquet"):
        write_parquet_file(tmp_path / path, YELLOW.columns, [make_trip()])
    (tmp_path / "zones.csv").write_text("LocationID,Borough\n3,Bronx\n")
    options = (
        "--lake {root} --zones {root}/zones.csv --table t{key} --output {root}/result"
    )
    args = f"{command} {options}".split()
    main([arg.format(root=tmp_path, key=uuid.uuid4().hex) for arg in args])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), column
    ) == [(expected,)]


def test_etl_loads_single_file_or_month_with_mixed_schemas(spark, tmp_path):
    bigint_passenger_schema = {**YELLOW.columns, "passenger_count": "bigint"}
    write_parquet_file(
        tmp_path / raw_path(name="a"),
        bigint_passenger_schema,
        [make_trip(passenger_count=3)],
    )
    write_parquet_file(
        tmp_path / raw_path(name="b [1]"),
        YELLOW.columns,
        [make_trip(passenger_count=2.0)],
    )
    (tmp_path / "zones.csv").write_text("LocationID,Borough\n3,Bronx\n")
    table = f"summary_{uuid.uuid4().hex}"
    etl_args = [
        "etl",
        "--lake",
        str(tmp_path),
        "--zones",
        f"{tmp_path}/zones.csv",
        "--table",
        table,
    ]
    main(etl_args)
    assert collect_sorted_rows(
        spark.table(table), "total_trips", "avg_passenger_count"
    ) == [(2, 2.5)]
    main([*etl_args, "--file", raw_path(name="b [1]")])
    assert collect_sorted_rows(
        spark.table(table), "total_trips", "avg_passenger_count"
    ) == [(1, 2.0)]


def test_query_command_prints_result(spark, data_dir, capsys):
    main(["query", "profile_shape", "--data", data_dir])
    assert "zone_lookup" in capsys.readouterr().out


def test_list_command_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == available_queries().keys()
    assert "monthly_trip_etl" in descriptions and all(descriptions.values())


def test_rejects_batch_with_invalid_period():
    with pytest.raises(SystemExit):
        main(["etl", "--lake", "anywhere", "--batch", "yellow-trip-data/2024/1"])
