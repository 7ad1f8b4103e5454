"""Command-line interface: ``python -m farelake COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.batches import Batch
from farelake.layouts import ALL_LAYOUTS
from farelake.plans.backfill import BATCHES_PER_STEP, backfill
from farelake.plans.gate import MIN_METRIC, run_gated_etl
from farelake.plans.landing import land_tables
from farelake.plans.monthly import run_file_etl, run_monthly_etl
from farelake.quality.records import RUN_TIME_FORMAT, Run
from farelake.reports import from_summary
from farelake.runtime.session import build_session
from farelake.sources.lake import Lake
from farelake.sources.stage import StageTable
from farelake.sources.tables import TRIP_TABLES
from farelake.sources.zones import read_zone_csv
from farelake.streaming import frequent_routes, ledger, refunds, trips
from farelake.streaming.ingest import ingest_new_files
from farelake.streaming.runner import Pace, StreamJob
from farelake.streaming.triggered import UploadTrigger

Command = Callable[[SparkSession, argparse.Namespace], None]

QUERY_PACKAGES = [
    "plans",
    "operators",
    "quality",
    "profiling",
    "reports",
    "streaming",
    "graph",
    "models",
]
REPORTS = {
    "distance": from_summary.distance_by_pickup_borough,
    "duration": from_summary.duration_by_dropoff_borough,
    "trips": from_summary.trips_by_month,
    "revenue": from_summary.revenue_by_route,
    "totals": from_summary.rollup_totals,
    "growth": from_summary.trip_growth,
}
STREAMS = {
    "upload-ledger": ledger.update_upload_ledger,
    "distinct-trips": trips.update_distinct_trips,
    "file-defects": trips.update_file_defects,
    "refunds": refunds.update_refund_matches,
    "frequent-routes": frequent_routes.update_frequent_routes,
}
STREAMS_BY_BOROUGH = {
    "hourly-pickups": trips.update_hourly_pickups,
    "route-revenue": trips.update_route_revenue,
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"farelake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _lake(options: argparse.Namespace) -> Lake:
    overrides = {name: getattr(options, name) for name in ("raw", "zones", "table")}
    return Lake.at(
        options.lake, **{name: value for name, value in overrides.items() if value}
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land source tables in the raw layer, along with their zone lookup if the lake has none."""
    layouts = [layout for layout in ALL_LAYOUTS if layout.table in options.tables]
    print(*land_tables(spark, options.data, _lake(options), layouts), sep="\n")


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the monthly job on one file, or on some or all batches of the raw layer."""
    run = Run.start(options.run_time)
    if options.file:
        folder, _, file_name = options.file.rpartition("/")
        result = run_file_etl(spark, _lake(options), folder, file_name, run)
    else:
        result = run_monthly_etl(spark, _lake(options), options.batch, run)
    for batch, status in result.statuses.items():
        print(batch, status)


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the monthly job, publishing only the batches that pass the quality gate."""
    lake = _lake(options)
    _output_result(run_gated_etl(spark, lake, options.batch, options.minimum), options)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a backfill, skipping batches it has already completed."""
    loaded = backfill(
        spark, _lake(options), options.name, options.step, options.stop_after
    )
    print(*loaded, sep="\n")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the batches that have new raw files since the last run."""
    ingest_new_files(spark, _lake(options), Pace(options.every))


def _uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files referenced by new upload notifications."""
    lake = _lake(options)
    job = StreamJob(
        spark, options.inbox, f"{lake.progress}/uploads", Pace(options.every)
    )
    UploadTrigger(job, lake).update()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming query's result with new files from the inbox directory."""
    lake = _lake(options)
    job = StreamJob(
        spark, options.inbox, f"{lake.live}/{options.name}", Pace(options.every)
    )
    if options.name in STREAMS:
        _output_result(STREAMS[options.name](job), options)
    else:
        _output_result(
            STREAMS_BY_BOROUGH[options.name](job, read_zone_csv(spark, lake.zones)),
            options,
        )


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register externally written stage partitions and columns in the catalog table."""
    print(*StageTable.of(spark, _lake(options)).register(), sep="\n")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report against the summary table."""
    _output_result(
        REPORTS[options.name](StageTable.of(spark, _lake(options)).read()), options
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query over a directory of source tables."""
    _output_result(available_queries()[options.name](spark, options.data), options)


def run_time(text: str) -> datetime:
    """Read a UTC time such as ``2024-05-01T06:00:00Z``."""
    return datetime.strptime(text, RUN_TIME_FORMAT)


def _lake_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help="root folder or URI of the lake")
    command.add_argument("--raw", help="raw folder, if not LAKE/raw")
    command.add_argument(
        "--zones", help="zone lookup CSV, if not in LAKE/raw/taxi-zones"
    )
    command.add_argument("--table", help="name of the stage table, if not trip_summary")


def _batch_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--batch", action="append", type=Batch.parse, metavar="TYPE/YYYY/MM"
    )


def _data_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="folder of delivered tables")


def _pace_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help="keep running and look for input this often: '1 minute'"
    )


def _inbox_options(command: argparse.ArgumentParser) -> None:
    _pace_options(command)
    command.add_argument(
        "--inbox", required=True, help="holds a folder of Parquet files per table"
    )


def _result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", help="write the result to this new Parquet folder")
    command.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="farelake", description="Taxi trip jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    land_parser = add_command("land", _land, _lake_options, _data_options)
    land_parser.add_argument(
        "--tables", nargs="+", choices=TRIP_TABLES, default=TRIP_TABLES
    )
    etl_parser = add_command("etl", _etl, _lake_options)
    input_group = etl_parser.add_mutually_exclusive_group()
    _batch_options(input_group)
    input_group.add_argument("--file", metavar="raw/TYPE/year=YYYY/month=MM/NAME")
    etl_parser.add_argument(
        "--run-time", type=run_time, help="as 2024-05-01T06:00:00Z; repeat to retry"
    )
    gate_parser = add_command(
        "gate", _gate, _lake_options, _batch_options, _result_options
    )
    gate_parser.add_argument(
        "--minimum", type=float, default=MIN_METRIC, help="of every quality metric"
    )
    backfill_parser = add_command("backfill", _backfill, _lake_options)
    backfill_parser.add_argument(
        "--name", default="default", help="a new name starts over"
    )
    backfill_parser.add_argument(
        "--step", type=int, default=BATCHES_PER_STEP, help="batches per step"
    )
    backfill_parser.add_argument(
        "--stop-after", type=int, help="load at most this many batches now"
    )
    add_command("ingest", _ingest, _lake_options, _pace_options)
    add_command("uploads", _uploads, _lake_options, _inbox_options)
    stream_parser = add_command(
        "stream", _stream, _lake_options, _inbox_options, _result_options
    )
    stream_parser.add_argument("name", choices=[*STREAMS, *STREAMS_BY_BOROUGH])
    add_command("register", _register, _lake_options)
    add_command("report", _report, _lake_options, _result_options).add_argument(
        "name", choices=REPORTS
    )
    query_parser = add_command("query", _query, _data_options, _result_options)
    query_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    if options.run is None:
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
