"""Resolve location IDs against the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small

BOROUGH_PAIR = ["puborough", "doborough"]

# Boroughs in the service area; any other lookup value is reported as "off_list".
BOROUGHS = ("EWR", "Queens", "Bronx", "Manhattan", "Staten Island", "Brooklyn")


def zone_id() -> Column:
    """Parse ``locationid`` as a bigint; null unless it is digits, optionally padded with spaces."""
    return F.regexp_extract("locationid", r"\A *([0-9]+) *\z", 1).try_cast("bigint")


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Add the ``zone_id`` join key and drop lookup rows where it is null."""
    return zones.withColumn("zone_id", zone_id()).filter(F.col("zone_id").isNotNull())


def join_zones(
    df: DataFrame, zone_attributes: DataFrame, location_col: str
) -> DataFrame:
    """Left-join ``df`` on ``location_col`` to a DataFrame keyed by ``zone_id``."""
    lookup = broadcast_if_small(
        zone_attributes.withColumnRenamed("zone_id", "_zone_id")
    )
    return df.join(lookup, F.col(location_col) == F.col("_zone_id"), "left").drop(
        "_zone_id"
    )


def with_borough(
    df: DataFrame, zones: DataFrame, location_col: str, output_col: str
) -> DataFrame:
    """Add the borough for ``location_col`` as ``output_col``, without normalising its text.

    Unmatched IDs yield null. An ID duplicated in the lookup yields one row per match.
    """
    boroughs = filter_valid_zones(zones).select(
        "zone_id", F.col("borough").alias(output_col)
    )
    return join_zones(df, boroughs, location_col)


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``puborough`` and ``doborough`` using :func:`with_borough`."""
    with_pickup_borough = with_borough(trips, zones, "pulocationid", "puborough")
    return with_borough(with_pickup_borough, zones, "dolocationid", "doborough")


def with_zone_label(
    df: DataFrame, zones: DataFrame, location_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Add each zone's minimum non-null ``label_col`` as ``output_col``, preserving row count."""
    labels = (
        filter_valid_zones(zones)
        .groupBy("zone_id")
        .agg(F.min(label_col).alias(output_col))
    )
    return join_zones(df, labels, location_col)


def flag_zone_ids(zones: DataFrame) -> DataFrame:
    """Add ``zone_id`` and ``id_status``: ``bad`` IDs never join, ``repeated`` IDs cause fan-out."""
    id_counts = (
        filter_valid_zones(zones).groupBy("zone_id").agg(F.count("*").alias("listings"))
    )
    status = (
        F.when(F.col("zone_id").isNull(), "bad")
        .when(F.col("listings") > 1, "repeated")
        .otherwise("ok")
    )
    zones_with_counts = join_zones(
        zones.withColumn("zone_id", zone_id()), id_counts, "zone_id"
    )
    return zones_with_counts.withColumn("id_status", status).drop("listings")


def coverage_gaps(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each table's location IDs with lookup problems, and their pickup and dropoff counts.

    Counts are aggregated before the join, so duplicate lookup rows cannot inflate them.
    """
    trip_locations = trips.select(
        "table_name",
        F.posexplode(F.array("pulocationid", "dolocationid")).alias(
            "end", "location_id"
        ),
    )
    location_counts = (
        trip_locations.filter(F.col("location_id").isNotNull())
        .groupBy("table_name", "location_id")
        .agg(
            F.count_if(F.col("end") == 0).alias("pickups"),
            F.count_if(F.col("end") == 1).alias("dropoffs"),
        )
    )
    lookup_stats = (
        filter_valid_zones(zones)
        .groupBy("zone_id")
        .agg(F.count("*").alias("lookup_rows"), F.min("borough").alias("borough"))
    )
    problem = (
        F.when(F.col("lookup_rows").isNull(), "unmatched")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("borough").isNull(), "no_borough")
        .when(~F.col("borough").isin(*BOROUGHS), "off_list")
    )
    return (
        join_zones(location_counts, lookup_stats, "location_id")
        .select(
            "table_name",
            "location_id",
            problem.alias("problem"),
            F.coalesce("lookup_rows", F.lit(0)).alias("lookup_rows"),
            "pickups",
            "dropoffs",
        )
        .filter(F.col("problem").isNotNull())
    )
