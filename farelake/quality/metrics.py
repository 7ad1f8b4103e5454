"""Table-level quality metrics, computed as plain aggregates.

The model follows Schelter et al., "Automating Large-Scale Data Quality Verification", PVLDB 11(12),
2018. A metric with no input values is null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.operators.frames import any_of, alias_columns


class ScanMetric(ABC):
    """A metric that supports partial aggregation, so it can share any scan."""

    @abstractmethod
    def partial(self) -> Column:
        """Return the aggregate that computes the partial state for a subset of rows."""

    @abstractmethod
    def combine(self, state: Column, row_count: Column) -> Column:
        """Return the aggregate that merges each partial ``state`` and ``row_count`` into the metric."""


@dataclass(frozen=True)
class Size(ScanMetric):
    """The number of rows."""

    def partial(self) -> Column:
        return F.count("*")

    def combine(self, state: Column, row_count: Column) -> Column:
        return F.sum(state)


@dataclass(frozen=True)
class Minimum(ScanMetric):
    """The smallest non-null value of a column."""

    name: str

    def partial(self) -> Column:
        return F.min(column(self.name))

    def combine(self, state: Column, row_count: Column) -> Column:
        return F.min(state)


@dataclass(frozen=True)
class NullMetric(ScanMetric):
    """An always-null placeholder for a declared metric that is incompatible with its table."""

    def partial(self) -> Column:
        return F.lit(None).cast("double")

    def combine(self, state: Column, row_count: Column) -> Column:
        return F.min(state)


class RowRatio(ScanMetric):
    """The fraction of rows that satisfy a predicate."""

    @abstractmethod
    def passes(self) -> Column:
        """Return the row-level predicate, which must never evaluate to null."""

    def partial(self) -> Column:
        return F.count_if(self.passes())

    def combine(self, state: Column, row_count: Column) -> Column:
        return F.try_divide(F.sum(state), F.sum(row_count))


@dataclass(frozen=True)
class Completeness(RowRatio):
    """The fraction of rows in which a column is not null."""

    name: str

    def passes(self) -> Column:
        return column(self.name).isNotNull()


@dataclass(frozen=True)
class Containment(RowRatio):
    """The fraction of rows in which a column is null or exactly matches an allowed value."""

    name: str
    allowed: tuple

    def passes(self) -> Column:
        col = column(self.name)
        return col.isNull() | col.isin(
            [value for value in self.allowed if value is not None]
        )


@dataclass(frozen=True)
class NonNegativity(RowRatio):
    """The fraction of rows in which a column is null or non-negative."""

    name: str

    def passes(self) -> Column:
        return F.coalesce(column(self.name) >= 0, F.lit(True))


@dataclass(frozen=True)
class Uniqueness:
    """The fraction of rows whose key occurs exactly once; see :func:`compute_key_statistics`."""

    key: tuple[str, ...]


Metric = ScanMetric | Uniqueness


def _aggregate_per_key(
    df: DataFrame, key: Sequence[str], by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the row count (``_copies``) and ``extra_aggs`` per group and key.

    ``_has_value`` is true if any key column is non-null.
    """
    key_columns = {f"_key_{index}": column(name) for index, name in enumerate(key)}
    counts_df = df.groupBy(*by, *alias_columns(key_columns)).agg(
        F.count("*").alias("_copies"), *extra_aggs
    )
    return counts_df.withColumn("_has_value", any_of(map(F.isnotnull, key_columns)))


def _key_aggregates() -> dict[str, Column]:
    occurrences = F.when(F.col("_has_value"), F.col("_copies"))
    return {
        "key_rows": F.zeroifnull(F.sum(occurrences)),
        "distinct_keys": F.count(occurrences),
        "single_keys": F.count_if(occurrences == 1),
        "uniqueness": F.count_if(occurrences == 1) / F.sum(occurrences),
    }


def compute_key_statistics(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``key_rows``, ``distinct_keys``, ``single_keys`` and ``uniqueness`` per group.

    Rows whose key columns are all null are ignored; other keys use null-safe equality. Every
    occurrence of a duplicate key counts against uniqueness.
    """
    return (
        _aggregate_per_key(df, key, by)
        .groupBy(*by)
        .agg(*alias_columns(_key_aggregates()))
    )


def _compute_in_single_scan(
    df: DataFrame, key: Sequence[str], metrics: Mapping[str, Metric], by: Sequence[str]
) -> DataFrame:
    """Compute the given scan metrics and the uniqueness of ``key`` in a single scan."""
    scan_metrics = {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, ScanMetric)
    }
    partial_aggs = {name: metric.partial() for name, metric in scan_metrics.items()}
    final_aggs = dict.fromkeys(metrics, _key_aggregates()["uniqueness"])
    for name, metric in scan_metrics.items():
        final_aggs[name] = metric.combine(F.col(name), F.col("_copies"))
    return (
        _aggregate_per_key(df, key, by, *alias_columns(partial_aggs))
        .groupBy(*by)
        .agg(*alias_columns(final_aggs))
    )


def compute_metrics(
    df: DataFrame,
    metrics: Mapping[str, Metric],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with a column per named metric, or a single row if ``by`` is empty.

    Each uniqueness key requires one scan and shuffle; all other metrics share the first scan.
    Groups listed in ``groups`` appear even if they have no rows.
    """
    uniqueness_keys = {
        name: metric.key
        for name, metric in metrics.items()
        if isinstance(metric, Uniqueness)
    }
    first_key = next(iter(uniqueness_keys.values()), ())
    metrics_by_key: dict[tuple[str, ...], dict[str, Metric]] = {}
    for name, metric in metrics.items():
        metrics_by_key.setdefault(uniqueness_keys.get(name, first_key), {})[
            name
        ] = metric
    result_dfs = [
        _compute_in_single_scan(df, key, key_metrics, by)
        for key, key_metrics in metrics_by_key.items()
    ]
    if groups is not None:
        result_dfs.append(groups.select(*by))

    def merge_metric(name: str) -> Column:
        return (
            F.coalesce(F.max(name), F.lit(0))
            if metrics[name] == Size()
            else F.max(name)
        )

    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )
    return combined_df.groupBy(*by).agg(
        *(merge_metric(name).alias(name) for name in metrics)
    )
