"""Helpers for batches, the (vehicle type, year, month) partitions that source files belong to."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

BATCH_COLUMNS = ["vehicle_type", "year", "month"]
BATCH_SCHEMA = "vehicle_type string, year string, month string"

# Matches the period in a source path, e.g. year=2024/month=01. The regex runs on every row, and is
# a third faster without capture groups and quantifiers.
PERIOD_PATTERN = r"year=\d\d\d\d/month=\d\d"


class Batch(NamedTuple):
    """Identifies one month of files for a vehicle type. Year and month are zero-padded strings."""

    vehicle_type: str
    year: str
    month: str

    @classmethod
    def of(cls, row: Row) -> Batch:
        """Create a batch from a row's batch columns."""
        return cls(row.vehicle_type, row.year, row.month)

    @classmethod
    def parse(cls, text: str) -> Batch:
        """Read the form that ``str(batch)`` writes, such as ``yellow-trip-data/2024/01``."""
        match = re.fullmatch("([^/]*)/([0-9]{4})/([0-9]{2})", text)
        if not match:
            raise ValueError(f"expected TYPE/YYYY/MM, got {text!r}")
        return cls(*match.groups())

    @classmethod
    def of_path(cls, path: str) -> Batch:
        """Parse the batch from a source path, using the same rules as :func:`batch_columns`."""
        period = re.search(PERIOD_PATTERN, path, re.ASCII)
        if not period:
            raise ValueError(f"{path!r} names no period year=YYYY/month=MM")
        return cls(path.split("/")[1], *re.findall("[0-9]+", period[0]))

    def __str__(self) -> str:
        return "/".join(self)


def extract_period(path: Column) -> Column:
    """Extract the first ``year=DDDD/month=DD`` from a path, or an empty string if there is none."""
    return F.regexp_extract(path, PERIOD_PATTERN, 0)


def batch_columns(path: Column, period: Column | None = None) -> dict[str, Column]:
    """Derive the three batch columns from a path; all are null if it contains no period.

    The vehicle type is the path's second segment. Pass ``period`` if :func:`extract_period` has
    already been computed.
    """
    period = extract_period(path) if period is None else period
    columns = {
        "vehicle_type": F.substring_index(F.substring_index(path, "/", 2), "/", -1),
        "year": F.substring(period, len("year=") + 1, 4),
        "month": F.substring(period, len("year=YYYY/month=") + 1, 2),
    }
    return {name: F.when(period != "", expr) for name, expr in columns.items()}


def in_batches(batches: Iterable[Batch]) -> Column:
    """Return a predicate matching rows that belong to any of ``batches``."""
    return F.concat_ws("/", *BATCH_COLUMNS).isin([str(batch) for batch in batches])


def batch_month_label() -> Column:
    """Format the batch's period as ``YYYY-MM``."""
    return F.concat("year", F.lit("-"), "month")


def batch_month_index() -> Column:
    """Convert the batch's period to an index where consecutive months differ by one.

    Returns null if the month is not a valid calendar month (01 to 12).
    """
    month = F.col("month").cast("int")
    return F.when(month.between(1, 12), F.col("year").cast("int") * 12 + month - 1)
