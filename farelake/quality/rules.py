"""Data quality constraints configured in a rules table instead of in code."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from farelake.operators.frames import create_empty_df, union_all
from farelake.quality.checks import Assertion, Check, verify
from farelake.quality.metrics import (
    Completeness,
    Containment,
    Metric,
    Minimum,
    NonNegativity,
    Size,
    Uniqueness,
    NullMetric,
)
from farelake.runtime.session import collect_bounded

COMPARISONS = {"=": operator.eq, ">=": operator.ge, "<=": operator.le}
RESULT_SCHEMA = (
    "rule_id bigint, target_table string, check_name string, metric double, "
    "constraint_status string, check_status string, suite_status string"
)

# Capped because each rule adds an expression to the query plan.
MAX_RULES = 10_000


def build_rule_metric(rule: Row, schema: StructType) -> Metric:
    """Return the rule's metric, or :class:`NullMetric` if the rule is invalid for the schema."""
    if rule.rule_kind == "size":
        return Size()
    fields_by_name = {field.name.lower(): field for field in schema}
    fields = [
        fields_by_name.get((name or "").lower()) for name in rule.column_names or []
    ]
    if not fields or None in fields:
        return NullMetric()
    if rule.rule_kind == "uniqueness":
        return Uniqueness(tuple(sorted({field.name for field in fields})))

    name = fields[0].name
    data_type = fields[0].dataType
    match rule.rule_kind, data_type, len(fields):
        case "complete", _, 1:
            return Completeness(name)
        case "contained_in", StringType(), 1:
            return Containment(name, tuple(rule.allowed_values or ()))
        case "non_negative", NumericType(), 1:
            return NonNegativity(name)
        case "min", NumericType(), 1:
            return Minimum(name)
    return NullMetric()


def build_rule_assertion(comparison: str, threshold: float) -> Assertion:
    """Build an assertion comparing a metric to ``threshold``. Unknown operators always fail."""

    def assertion(metric: Column) -> Column:
        compare = COMPARISONS.get(comparison)
        return compare(metric, threshold) if compare else F.lit(False)

    return assertion


def verify_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each rule on its ``target_table`` and return statuses per rule, check and table.

    A rule with an unknown table, unknown kind or invalid column gets a null metric and fails
    without affecting other rules. Each table is scanned once, or once per uniqueness key.
    """
    spark = rules.sparkSession
    suites: dict[str, dict[tuple[str, str], Check]] = {}
    for rule in collect_bounded(rules, "quality rules", MAX_RULES):
        table = tables.get(rule.target_table)
        metric = (
            NullMetric() if table is None else build_rule_metric(rule, table.schema)
        )
        checks = suites.setdefault(rule.target_table, {})
        check_key = (rule.check_level, rule.check_name)
        checks[check_key] = checks.get(check_key, Check(*check_key)).demands(
            str(rule.rule_id),
            metric,
            build_rule_assertion(rule.comparison, rule.threshold),
        )

    empty_df = create_empty_df(spark, RESULT_SCHEMA)
    results = (
        verify(tables.get(target, spark.range(0)), list(checks.values()))
        .withColumns({"rule_id": F.col("constraint_name").cast("bigint")})
        .withColumn("target_table", F.lit(target))
        .select(empty_df.columns)
        for target, checks in suites.items()
    )
    return union_all([empty_df, *results])
