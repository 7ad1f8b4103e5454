"""Edge-case rows missing from the source tables. All are synthetic, including the malformed JSON."""

import json
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.layouts import ALL_LAYOUTS, GREEN, YELLOW
from tests.support import (
    EVENT_COLUMNS,
    ZONE_COLUMNS,
    make_arrow_table,
    at,
    raw_path,
    make_trip,
)


def make_s3_record(key, bucket="example-bucket", size=1):
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}}


def payload(*records):
    return json.dumps({"Records": list(records)})


def make_edge_case_trips(layout):
    def make_row(*args, **overrides):
        return make_trip(*args, layout=layout, **overrides)

    def make_path(period, name="trips"):
        return raw_path(period, name, layout)

    start = at("2024-01-09 08:00")
    return [
        {"source_path": make_path("2024/01")},
        make_row(None),
        make_row(minutes=None),
        make_row(route=(None, None)),
        make_row(route=(-7, 2**40)),
        # A batch with no valid trips that follows a month with no files, and an invalid month (13).
        make_row(source_path=make_path("2024/06")),
        make_row(source_path=make_path("2023/13")),
        # If a path contains two year/month partitions, the first takes precedence.
        make_row(source_path=make_path("2024/01", "year=2020/month=05/it's [new]+")),
        # Timestamps in a DST gap or overlap, and fractional seconds before the Unix epoch.
        make_row("2024-03-10 02:30:00.75", 45, source_path=make_path("2024/03")),
        make_row("2023-11-05 01:30", 45, source_path=make_path("2023/11")),
        make_row("1969-12-31 23:59:58.5", 0.1),
        make_row("1969-12-31 23:59:50.25", 0.1),
        # Half-cent rounding cases, and a refund with no matching charge.
        make_row(
            route=(901, 901), total_amount=1.005, trip_distance=0.125, fare_amount=2.675
        ),
        make_row(
            route=(902, 901),
            total_amount=-1.005,
            passenger_count=2.5,
            trip_distance=None,
        ),
        make_row(
            route=(903, 903), total_amount=-0.004, vendorid=None, store_and_fwd_flag=""
        ),
        # A long chain of near-duplicates, and a hot key made of exact duplicates.
        *(
            make_row(start + timedelta(seconds=15 * step), route=(8, 9))
            for step in range(40)
        ),
        *[make_row("2024-01-20 12:00", route=(74, 31))] * 300,
    ]


def make_mismatched_type_trips():
    """Return yellow trips whose paths have a wrong vehicle type, or an unknown one with special characters."""
    return [
        make_trip(source_path=raw_path(name="yellow_by_mistake", layout=GREEN)),
        make_trip(source_path="raw/_pedi cab's=[1]%/year=2024/month=01/a.parquet"),
    ]


def make_edge_case_zones():
    return [
        ("901", "Queens", 'Line one\nline "two", \\', ""),
        (" 0902", "", " padded ", None),
        ("903", "Half cent", None, None),
        ("-7", "Bronx", "Signed", None),
        ("8\n", "Bronx", "Line break", None),
        ("٣", "Bronx", "Other digits", None),
        ("99999999999999999999", "Bronx", "Too large", None),
        ("", "Bronx", "# Empty", None),
        (None, None, None, None),
    ]


def make_edge_case_events():
    encoded_key = raw_path().replace("=", "%3D")
    valid_payload = payload(make_s3_record(encoded_key))
    payloads = [
        valid_payload,
        valid_payload + " trailing",
        valid_payload + "}",
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        "",
        "null",
        json.dumps({"Records": make_s3_record(encoded_key)}),
        payload(7, make_s3_record("raw/second.parquet")),
        payload(make_s3_record("raw/first.parquet"), "text", None),
        payload(make_s3_record("no-slash")),
        payload(make_s3_record("")),
        payload(make_s3_record("raw/t/year%3D2024/month%3D01/")),
        payload(make_s3_record("raw/t/year%3d2024/month%3d01/a%3Db.parquet")),
        payload(make_s3_record("twice", size=5), make_s3_record("twice", size=None)),
        payload(make_s3_record("raw/no-bucket.parquet", bucket=None)),
        payload(make_s3_record(raw_path("2024/06", layout=GREEN))),
    ]
    sent_at = at("2024-03-10 02:30")
    events = [(10**12 + i, sent_at, body) for i, body in enumerate(payloads)]
    return [*events, *events[:3], (10**12 - 1, at("2030-01-01"), valid_payload)]


def write_tables_with_edge_cases(source_dir, target_dir):
    edge_cases = {
        layout.table: (layout.columns, make_edge_case_trips(layout))
        for layout in ALL_LAYOUTS
    }
    edge_cases[YELLOW.table][1].extend(make_mismatched_type_trips())
    edge_cases["zone_lookup"] = (ZONE_COLUMNS, make_edge_case_zones())
    edge_cases["upload_events"] = (EVENT_COLUMNS, make_edge_case_events())
    for name, (columns, rows) in edge_cases.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = make_arrow_table(columns, rows).cast(source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
    for name in ("zone_lookup_next", "quality_rules", "audit_history"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
