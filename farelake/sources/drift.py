"""Read Parquet files as one table despite schema drift in types, name casing and column sets.

Spark merges Parquet footers on its executors, but fails when a column is an integer in one file and
a double in another. The paths are therefore bisected until each group merges, first across folders
and only then within a folder. Groups with the same schema are scanned together and cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.names import column
from farelake.layouts import to_schema_ddl
from farelake.operators.frames import create_empty_df, union_all
from farelake.runtime import files

# Spark error conditions for files that conflict in data type, name casing or partition depth.
_SCHEMA_CONFLICT_ERRORS = (
    "CANNOT_MERGE",
    "COLUMN_ALREADY_EXISTS",
    "CONFLICTING_PARTITION_COLUMN_NAMES",
)


def _group_paths_by_schema(
    spark: SparkSession, base_path: str, paths: Sequence[str]
) -> list[tuple[StructType, Sequence[str]]]:
    """Split ``paths`` into groups that can each be read with one schema. Skip empty folders."""
    try:
        reader = spark.read.options(basePath=base_path, mergeSchema=True)
        return [(reader.parquet(*map(files.escape_glob, paths)).schema, paths)]
    except (Py4JJavaError, PySparkException) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return []
        entries = paths if len(paths) > 1 else files.list_folder(spark, paths[0])
        if not entries or not any(
            condition in str(error) for condition in _SCHEMA_CONFLICT_ERRORS
        ):
            raise
    halves = filter(None, (entries[: len(entries) // 2], entries[len(entries) // 2 :]))
    return [
        group
        for half in halves
        for group in _group_paths_by_schema(spark, base_path, half)
    ]


def _cast_field(field: StructField | None, dtype: str) -> Column:
    if field is None:
        return F.lit(None).cast(dtype)
    value = column(field.name)
    if field.dataType.simpleString() == dtype:
        return value
    if field.dataType.typeName() == "string" and dtype == "bigint":
        # IDs exported from a spreadsheet arrive as "7.0".
        return F.coalesce(
            value.try_cast(dtype), value.try_cast("decimal(38,9)").try_cast(dtype)
        )
    return value.try_cast(dtype)


def conform_columns(schema: StructType, columns: Mapping[str, str]) -> list[Column]:
    """Build expressions that conform ``schema`` to ``columns``, matching names case-insensitively.

    Missing columns and values that cannot be cast become null; no rows are dropped.
    """
    fields = {field.name.lower(): field for field in schema}
    return [
        _cast_field(fields.get(name.lower()), dtype).alias(name)
        for name, dtype in columns.items()
    ]


def _to_read_field(field: StructField, partition_columns: Sequence[str]) -> StructField:
    """Return the field to use in the read schema.

    Partition values are read as strings so that month=01 does not become 1. Timestamps are read
    as TIMESTAMP_NTZ to avoid time zone conversion.
    """
    if field.name.lower() in partition_columns:
        return StructField(field.name, StringType())
    if field.dataType == TimestampType():
        return StructField(field.name, TimestampNTZType())
    return field


def read_with_schema_drift(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    columns: Mapping[str, str],
    partition_columns: Sequence[str],
) -> DataFrame:
    """Read ``paths`` conformed to ``columns``, plus ``partition_columns`` and ``file_name``.

    Partition discovery starts at ``base_path``.
    """
    target_columns = {**columns, **dict.fromkeys(partition_columns, "string")}
    paths_by_schema: dict[StructType, list[str]] = {}
    for source_schema, group_paths in _group_paths_by_schema(spark, base_path, paths):
        schema = StructType(
            [_to_read_field(field, partition_columns) for field in source_schema]
        )
        paths_by_schema.setdefault(schema, []).extend(
            map(files.escape_glob, group_paths)
        )
    if not paths_by_schema:
        return create_empty_df(
            spark, to_schema_ddl({**target_columns, "file_name": "string"})
        )

    def read_group(schema: StructType) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths_by_schema[schema])
        )
        return df.select(
            *conform_columns(schema, target_columns), "_metadata.file_name"
        )

    return union_all(map(read_group, paths_by_schema))
