"""Basic table profiling: shape, row previews, value counts and column ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.operators.frames import get_columns_by_type, unpivot_columns


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def head(df: DataFrame, num_rows: int = 2) -> DataFrame:
    """Return the first rows, ordered by all columns ascending, nulls last, with a ``row_no``.

    Each task keeps only its local top N rows, which avoids a full sort.
    """
    columns = [column(name) for name in df.columns]
    top_df = df.orderBy(*(col.asc_nulls_last() for col in columns)).limit(num_rows)
    sort_key = F.struct(*(field for col in columns for field in (col.isNull(), col)))
    entry = F.struct(sort_key.alias("order"), F.struct(*columns).alias("row"))
    return (
        top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("row_no"), "col.row.*")
    )


def text_values(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per exact ``column_value`` of each string column, including null."""
    return (
        unpivot_columns(df, get_columns_by_type(df, "string"), "string")
        .groupBy("column_name", F.col("value").alias("column_value"))
        .agg(F.count("*").alias("row_count"))
    )


def compute_column_ranges(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``min_LABEL`` and ``max_LABEL`` per group. ``columns`` maps labels to column names."""
    range_exprs = (
        agg_func(column(name)).alias(f"{prefix}_{label}")
        for label, name in columns.items()
        for prefix, agg_func in [("min", F.min), ("max", F.max)]
    )
    return df.groupBy(*by).agg(*range_exprs)
