"""Read and write the zone lookup as CSV, with a header row and all columns as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONE_COLUMNS = ["locationid", "borough", "zone_name", "service_zone"]
ZONE_SCHEMA = ", ".join(f"{name} string" for name in ZONE_COLUMNS)

# Use RFC 4180 quoting and preserve whitespace: 'Bronx ' is a different borough from 'Bronx'.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads quoted empty strings as null. With a Unicode non-character as the null
# marker, only unquoted empty fields are read as null.
_UNUSED_NULL_MARKER = "\uffff"


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write a version of the zone lookup to a new directory."""
    zones.select(ZONE_COLUMNS).write.options(**CSV_DIALECT).csv(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup verbatim: ``N/A`` stays a string and ``007`` keeps its leading zeros.

    Column names come from the header and are lowercased, so the file may use any order or case.
    """
    zones = spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )
    return zones.toDF(*(name.lower() for name in zones.columns))
