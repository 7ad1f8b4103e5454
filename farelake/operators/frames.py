"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.names import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``table_name`` column with each one's mapping key."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*nulls).limit(0)


def create_string_df(
    spark: SparkSession, names: Sequence[str], rows: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a DataFrame of string columns from job arguments without starting Python workers."""
    columns = [
        pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))
    ]
    return spark.createDataFrame(pa.table(columns, names=list(names)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its input files, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the columns are non-null. Supports Parquet predicate pushdown."""
    return all_of(column(name).isNotNull() for name in names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [expression.alias(name) for name, expression in columns.items()]


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns that have one of the given types, such as ``"bigint"``."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def unpivot_columns(
    df: DataFrame, names: Sequence[str], dtype: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``column_name`` and ``value``, casting values to ``dtype``."""
    if not names:
        placeholders = {"column_name": F.lit(""), "value": F.lit(None).cast(dtype)}
        return df.select(*id_columns, *alias_columns(placeholders)).limit(0)
    values = [column(name).cast(dtype).alias(name) for name in names]
    return df.select(*id_columns, *values).unpivot(
        list(id_columns), None, "column_name", "value"
    )


def aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each named column with ``agg_fn``, returning one row per group and ``column_name``.

    All columns are aggregated in a single pass and only the result is unpivoted, which is much
    cheaper than unpivoting the input.
    """
    structs = (
        F.struct(*alias_columns({"column_name": F.lit(name), **agg_fn(name)}))
        for name in names
    )
    aggregated = df.groupBy(*group_by).agg(F.array(*structs).alias("_columns"))
    return aggregated.select(*group_by, F.inline("_columns"))
