"""Suggest constraints by profiling historical data, and evaluate them on later data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.operators.frames import (
    get_columns_by_type,
    aggregate_per_column,
    union_tables,
    unpivot_columns,
)
from farelake.quality.checks import SUCCESS, WARNING, Check, verify
from farelake.quality.metrics import Completeness, Containment, Metric, NonNegativity
from farelake.quality.rules import MAX_RULES, build_rule_assertion
from farelake.runtime.session import collect_bounded
from farelake.runtime.workspace import checkpoint

MAX_ALLOWED_VALUES = 10
_COLUMN_KEY = ["table_name", "column_name"]


def _profile_columns(df: DataFrame) -> DataFrame:
    numeric_cols = get_columns_by_type(df, "bigint", "double")
    return aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "rows": F.count("*"),
            "values": F.count(column(name)),
            "never_negative": (
                F.min(column(name)) >= 0 if name in numeric_cols else F.lit(False)
            ),
        },
    )


def _infer_allowed_values(training_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer ``allowed_values`` for low-cardinality columns, counting values before collecting."""
    unpivoted = union_tables(
        {
            name: unpivot_columns(
                df, get_columns_by_type(df, "string", "bigint"), "string"
            )
            for name, df in training_tables.items()
        }
    )
    values = unpivoted.filter(F.col("value").isNotNull()).distinct()
    low_cardinality = (
        values.groupBy(_COLUMN_KEY).count().filter(F.col("count") <= MAX_ALLOWED_VALUES)
    )
    return (
        values.join(low_cardinality, _COLUMN_KEY, "left_semi")
        .groupBy(_COLUMN_KEY)
        .agg(F.array_sort(F.collect_list("value")).alias("allowed_values"))
    )


def suggest_rules(training_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest rules that each training table satisfies, one per column and ``rule_kind``.

    ``complete`` is always suggested, with the observed completeness truncated to two decimal places
    as ``threshold``. ``non_negative`` is suggested for numeric columns with no negative values, and
    ``contained_in`` for string and integer columns with at most ten distinct values. An empty table
    produces no suggestions.
    """
    profile = union_tables(
        {name: _profile_columns(df) for name, df in training_tables.items()}
    )
    is_completeness_rule = F.col("rule_kind") == "complete"
    percent_complete = F.call_function("div", F.col("values") * 100, F.col("rows"))
    profile_rules = (
        profile.withColumn("rule_kind", F.explode(F.lit(["complete", "non_negative"])))
        .filter((F.col("rows") > 0) & (is_completeness_rule | F.col("never_negative")))
        .withColumn(
            "threshold",
            F.when(is_completeness_rule, percent_complete / 100).otherwise(1.0),
        )
        .select(*_COLUMN_KEY, "rule_kind", "threshold")
    )
    containment_rules = _infer_allowed_values(training_tables).withColumns(
        {"rule_kind": F.lit("contained_in"), "threshold": F.lit(1.0)}
    )
    return profile_rules.unionByName(containment_rules, allowMissingColumns=True)


def _build_metric(rule: Row) -> Metric:
    if rule.rule_kind == "contained_in":
        return Containment(rule.column_name, tuple(rule.allowed_values))
    if rule.rule_kind == "non_negative":
        return NonNegativity(rule.column_name)
    return Completeness(rule.column_name)


def evaluate_suggestions(
    suggestions: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate each suggestion on ``tables``, adding ``test_metric`` and a ``holds`` pass flag."""
    rules = checkpoint(
        suggestions.withColumn(
            "constraint_name", F.concat_ws(":", "rule_kind", "column_name")
        )
    )
    checks: dict[str, Check] = {}
    for rule in collect_bounded(rules, "suggested rules", MAX_RULES):
        checks[rule.table_name] = checks.get(
            rule.table_name, Check(WARNING, "Suggested")
        ).demands(
            rule.constraint_name,
            _build_metric(rule),
            build_rule_assertion(">=", rule.threshold),
        )
    if not checks:
        defaults = {"test_metric": F.lit(None).cast("double"), "holds": F.lit(False)}
        return rules.select(suggestions.columns).withColumns(defaults)

    results = union_tables(
        {name: verify(tables[name], [check]) for name, check in checks.items()}
    )
    return rules.join(results, ["table_name", "constraint_name"]).select(
        *suggestions.columns,
        F.col("metric").alias("test_metric"),
        (F.col("constraint_status") == SUCCESS).alias("holds"),
    )
