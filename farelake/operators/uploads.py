"""Parse JSON upload notifications into job arguments and uploaded object records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import batch_columns
from farelake.layouts import ZONE_LOOKUP_KEY

# The subset of storage notification fields used by the jobs.
RECORDS_SCHEMA = (
    "array<struct<s3: struct<"
    "bucket: struct<name: string>, "
    "object: struct<key: string, size: bigint>>>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payloads(events: DataFrame) -> DataFrame:
    """Add an ``is_json`` flag and the ``records`` array, which is null for invalid JSON.

    Spark's parser stops after the first value and returns partial results for malformed input. To
    validate strictly, each payload is wrapped in an array ending with an unguessable sentinel. The
    array has just these two elements only if the payload is exactly one JSON value.
    """
    sentinel = uuid.uuid4().hex
    wrapped_payload = F.concat(F.lit("["), "payload", F.lit(f',"{sentinel}"]'))
    trailing_elements = F.slice(
        F.from_json(wrapped_payload, "array<string>", _STRICT_JSON), 2, 2
    )
    is_json = trailing_elements.eqNullSafe(F.lit([sentinel]))
    envelope = F.from_json(
        F.concat(F.lit('{"message":'), "payload", F.lit("}")),
        f"message struct<Records: {RECORDS_SCHEMA}>",
        _STRICT_JSON,
    )
    # A non-object element nulls the whole typed array; variant parsing keeps the other elements.
    variant_records = F.try_variant_get(
        F.try_parse_json("payload"), "$.Records", RECORDS_SCHEMA
    )
    records = F.when(
        F.col("is_json"), F.coalesce(envelope["message"]["Records"], variant_records)
    )
    # Using explode stops Spark from re-parsing the payload for each later use of these columns.
    flagged_events = events.withColumn("is_json", F.explode(F.array(is_json)))
    return flagged_events.withColumn("records", F.explode(F.array(records)))


def decode_equals(key: Column) -> Column:
    """Decode ``%3D`` to ``=``. All other escapes, including ``%3d``, are left unchanged."""
    return F.replace(key, F.lit("%3D"), F.lit("="))


def with_first_upload(events: DataFrame) -> DataFrame:
    """Add the ``bucket_name``, folder (``object_key``) and ``object_file`` of the first record.

    All three are null unless that record has both a bucket and a key. Only the folder is decoded.
    """
    first_record = F.get("records", 0)["s3"]
    bucket = first_record["bucket"]["name"]
    key = first_record["object"]["key"]
    uploads = parse_payloads(events).select(
        *events.columns,
        F.when(key.isNotNull(), bucket).alias("bucket_name"),
        F.when(bucket.isNotNull(), key).alias("key"),
    )
    file_name = F.substring_index("key", "/", -1)
    folder = F.left("key", F.length("key") - F.length(file_name) - 1)
    path_columns = {"object_key": decode_equals(folder), "object_file": file_name}
    return uploads.withColumns(path_columns).drop("key")


def job_arguments(events: DataFrame) -> DataFrame:
    """Return each message's monthly job arguments and a ``status`` showing if a run can start."""
    status = (
        F.when(F.col("bucket_name").isNull(), "bad_event")
        .when(F.col("year").isNull(), "no_period")
        .otherwise("start")
    )
    lookup_path = F.concat(F.lit("s3://"), "bucket_name", F.lit(f"/{ZONE_LOOKUP_KEY}"))
    batch_exprs = batch_columns(F.col("object_key"))
    upload_columns = ["bucket_name", "object_key", "object_file"]
    return (
        with_first_upload(events)
        .select("message_id", *upload_columns)
        .distinct()
        .withColumns(batch_exprs)
        .select(
            "message_id",
            status.alias("status"),
            *upload_columns,
            lookup_path.alias("reference_file_path"),
            *batch_exprs,
        )
    )


def explode_upload_records(parsed: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_payloads` into one row per record with an object key."""
    records = parsed.select(
        "message_id", "sent_at", F.posexplode("records").alias("position", "r")
    )
    return records.filter(F.col("r.s3.object.key").isNotNull()).select(
        "message_id",
        "sent_at",
        "position",
        F.col("r.s3.bucket.name").alias("bucket_name"),
        decode_equals(F.col("r.s3.object.key")).alias("object_path"),
        F.col("r.s3.object.size").alias("size_bytes"),
    )


def reconcile_uploads(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the notification counts and delivered row count for each trip file.

    ``status`` is ``missing`` if the file has no rows, ``unannounced`` if no message references it,
    ``skipped`` if it is never a message's first record and so triggers no run, otherwise ``ok``.
    """
    path = F.col("object_path")
    message_counts = (
        explode_upload_records(parse_payloads(events))
        .filter(path.startswith("raw/") & path.endswith(".parquet"))
        .groupBy(path.alias("source_path"), "message_id")
        .agg(F.min("position").alias("position"))
        .groupBy("source_path")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("position") == 0).alias("first_record_messages"),
        )
    )
    row_counts = trips.groupBy("source_path").agg(F.count("*").alias("row_count"))
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("messages") == 0, "unannounced")
        .when(F.col("first_record_messages") == 0, "skipped")
        .otherwise("ok")
    )
    return (
        message_counts.join(row_counts, "source_path", "full")
        .fillna(0)
        .withColumn("status", status)
    )
