"""File-level checks for wrong month partitions, late arrivals and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, batch_month_label
from farelake.functions.clock import month_label
from farelake.layouts import DROPOFF
from farelake.operators.trips import count_rows_per_file, with_batch_columns
from farelake.operators.uploads import explode_upload_records, parse_payloads


def file_periods(trips_df: DataFrame) -> DataFrame:
    """Compare each file's partition month with ``likely_month``, its most frequent dropoff month.

    The monthly job drops nearly all rows of a file whose ``status`` is ``misfiled`` or
    ``wrong_month``; moving the file to the likely month recovers them. Ties go to the earlier
    month. A file with no dropoff timestamps is ``undated``.
    """
    file_key = ["table_name", "source_path"]
    month_sort_key = F.when(
        F.isnotnull("ends_in"), F.struct(-F.col("count"), "ends_in", "count")
    )
    file_months_df = (
        trips_df.groupBy(
            *file_key, F.trunc(F.to_date(DROPOFF), "month").alias("ends_in")
        )
        .count()
        .groupBy(file_key)
        .agg(
            F.sum("count").alias("row_count"), F.min(month_sort_key).alias("commonest")
        )
    )
    status = (
        F.when(F.col("likely_month").isNull(), "undated")
        .when(F.col("filed_month").isNull(), "misfiled")
        .when(F.col("filed_month") != F.col("likely_month"), "wrong_month")
        .otherwise("ok")
    )
    return (
        with_batch_columns(file_months_df, keep_misfiled=True)
        .select(
            *file_key,
            "row_count",
            batch_month_label().alias("filed_month"),
            month_label(F.col("commonest.ends_in")).alias("likely_month"),
            (F.col("commonest.count") / F.col("row_count")).alias("likely_share"),
        )
        .withColumn("status", status)
    )


def delivery_delays(events_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return each batch's first and last file arrival, using each file's earliest upload event.

    ``days_to_complete`` counts the days from month end to the last arrival, which is how long the
    monthly summary stays provisional. It only covers files that have an upload event.
    """
    arrivals_df = (
        explode_upload_records(parse_payloads(events_df))
        .groupBy(F.col("object_path").alias("source_path"))
        .agg(F.min("sent_at").alias("announced_at"))
    )
    month_end = F.last_day(batch_month_label().try_cast("date"))
    return (
        count_rows_per_file(trips_df)
        .join(arrivals_df, "source_path", "left")
        .groupBy(BATCH_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.count("announced_at").alias("announced_files"),
            F.min("announced_at").alias("first_file_at"),
            F.max("announced_at").alias("last_file_at"),
        )
        .withColumn("days_to_complete", F.datediff("last_file_at", month_end))
    )


def resent_rows(df: DataFrame) -> DataFrame:
    """Count exact duplicates of rows from earlier files, per file and ``original_path``.

    A record's original is the first file that contains it, ordered by batch month and then path,
    with misfiled files last. Duplicates are attributed only to that file, never to later copies.
    """
    record_columns = [name for name in df.columns if name != "source_path"]
    month_order = batch_month_label().asc_nulls_last()
    record_window = Window.partitionBy(record_columns).orderBy(
        month_order, "source_path"
    )
    return (
        with_batch_columns(df.groupBy(df.columns).count(), keep_misfiled=True)
        .withColumn("original_path", F.first("source_path").over(record_window))
        .filter(F.col("source_path") != F.col("original_path"))
        .groupBy("source_path", "original_path")
        .agg(F.sum("count").alias("resent_rows"))
    )
