"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farelake.layouts import YELLOW, to_schema_ddl
from farelake.operators.trips import normalize, with_batch_columns
from farelake.plain_sql import load_sql

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
ZONE_COLUMNS = dict.fromkeys(
    ["locationid", "borough", "zone_name", "service_zone"], "string"
)
EVENT_COLUMNS = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "payload": "string",
}


def at(text):
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def raw_path(period="2024/01", name="trips", layout=YELLOW):
    year, month = period.split("/")
    return f"raw/{layout.vehicle_type}/year={year}/month={month}/{name}.parquet"


def make_trip(
    pickup="2024-01-05 10:00", minutes=10, route=(3, 2), layout=YELLOW, **values
):
    """Build a default January trip row for ``layout``, applying any overrides in ``values``."""
    pickup = at(pickup)
    dropoff = (
        None
        if pickup is None or minutes is None
        else pickup + timedelta(minutes=minutes)
    )
    row = {
        "source_path": raw_path(layout=layout),
        layout.pickup: pickup,
        layout.dropoff: dropoff,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "vendorid": 1,
        "ratecodeid": 1,
        "payment_type": 1,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "extra": 1.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        **values,
    }
    return {name: row.get(name) for name in layout.columns}


def make_arrow_table(columns, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, **columns):
    return spark.createDataFrame(
        make_arrow_table(columns, rows), to_schema_ddl(columns)
    )


def delivery(spark, rows, layout=YELLOW):
    return make_df(spark, rows, **layout.columns)


def make_batched_trips_df(spark, rows, layout=YELLOW):
    """Normalize :func:`make_trip` rows and add batch columns to match the readers' output."""
    normalized_df = normalize(delivery(spark, rows, layout))
    return with_batch_columns(
        normalized_df.selectExpr(f"'{layout.table}' AS table_name", "*")
    )


def make_zones_df(spark, rows=None):
    default_rows = [
        ("1", "EWR"),
        ("2", "Queens"),
        ("3", "Manhattan"),
        ("4", "Unknown"),
        ("5", "N/A"),
    ]
    return make_df(spark, default_rows if rows is None else rows, **ZONE_COLUMNS)


def write_parquet_file(path, columns, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(columns, rows), path)


def get_file_mtimes(directory):
    """Map each non-hidden file under ``directory`` to its modification time."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files if path.name[0] not in "._"}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(tuples):
    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") + 0.0 if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(tuples, key=sort_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def _type_name(kind):
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def assert_equals_sql(df, connection, sql, ordered=False):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, connection, query_name, ordered=False):
    assert_equals_sql(df, connection, load_sql(query_name), ordered)


def name_of(value):
    return getattr(value, "__name__", None)
