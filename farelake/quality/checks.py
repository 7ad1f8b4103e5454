"""Define data quality checks and verify them against any DataFrame.

Example::

    basic_check = Check(ERROR, "Basics").has_size(lambda size: size >= 3).is_unique("id")
    verify(df, [basic_check]).show()
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.quality.metrics import (
    Completeness,
    Containment,
    Metric,
    Minimum,
    NonNegativity,
    Size,
    Uniqueness,
    compute_metrics,
)

SUCCESS = "Success"
FAILURE = "Failure"
WARNING = "Warning"
ERROR = "Error"

# A predicate that a metric value must satisfy, e.g. ``lambda ratio: ratio >= 0.95``.
Assertion = Callable[[Column], Column]


def is_one(metric: Column) -> Column:
    """Return whether a ratio metric equals 1, meaning that all rows pass."""
    return metric == 1


def status(passed: Column, failure_status: Column | str = FAILURE) -> Column:
    """Return ``Success`` where ``passed`` is true, and ``failure_status`` where false or null."""
    return F.when(passed, SUCCESS).otherwise(failure_status)


@dataclass(frozen=True)
class Constraint:
    """A metric and the assertion it must satisfy. A null metric always fails."""

    name: str
    metric: Metric
    assertion: Assertion = is_one


@dataclass(frozen=True)
class Check:
    """A named list of constraints with a severity ``level`` reported on failure.

    Each method returns a new check with one constraint appended. Pass ``name`` to label it.
    """

    level: str
    name: str
    constraints: tuple[Constraint, ...] = ()

    def demands(
        self, name: str, metric: Metric, assertion: Assertion = is_one
    ) -> Check:
        """Require an arbitrary metric to satisfy an assertion."""
        return replace(
            self, constraints=(*self.constraints, Constraint(name, metric, assertion))
        )

    def has_size(self, assertion: Assertion, name: str = "size") -> Check:
        """Require the row count to satisfy an assertion."""
        return self.demands(name, Size(), assertion)

    def has_min(self, column: str, assertion: Assertion, name: str = "") -> Check:
        """Require a column's minimum to satisfy an assertion."""
        return self.demands(name or f"min_{column}", Minimum(column), assertion)

    def is_complete(self, column: str, name: str = "") -> Check:
        """Require a column to have no nulls."""
        return self.demands(name or f"complete_{column}", Completeness(column))

    def is_contained_in(self, column: str, allowed: Iterable, name: str = "") -> Check:
        """Require a column to contain only nulls and allowed values."""
        return self.demands(
            name or f"contained_{column}", Containment(column, tuple(allowed))
        )

    def is_non_negative(self, column: str, name: str = "") -> Check:
        """Require a column to have no negative values."""
        return self.demands(name or f"non_negative_{column}", NonNegativity(column))

    def has_uniqueness(
        self, columns: Sequence[str], assertion: Assertion = is_one, name: str = ""
    ) -> Check:
        """Require the fraction of rows that are unique on ``columns`` to satisfy an assertion."""
        name = name or "_".join(["unique", *columns])
        return self.demands(name, Uniqueness(tuple(columns)), assertion)

    def is_unique(self, column: str, name: str = "") -> Check:
        """Require a column to have no duplicate non-null values."""
        return self.has_uniqueness([column], name=name)


def verify(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate checks lazily, returning one row per constraint and ``by`` group.

    ``check_status`` is the check's level if any constraint under that check name fails.
    ``suite_status`` is the group's most severe status: Error, Warning, then Success. Metrics shared
    by several constraints are computed once. Groups listed in ``groups`` are evaluated even if they
    have no rows.
    """
    check_constraints = [
        (check, constraint) for check in checks for constraint in check.constraints
    ]
    if not check_constraints:
        raise ValueError("there are no constraints to verify")
    metric_names: dict[Metric, str] = {Size(): "checked_rows"}
    for _, constraint in check_constraints:
        metric_names.setdefault(constraint.metric, f"_metric_{len(metric_names)}")

    stack_args = []
    for check, constraint in check_constraints:
        value = F.col(metric_names[constraint.metric])
        labels = map(F.lit, (check.name, check.level, constraint.name))
        stack_args += [*labels, value.cast("double"), constraint.assertion(value)]
    result_columns = ["check_name", "check_level", "constraint_name", "metric", "_met"]
    metrics_df = compute_metrics(
        df, {name: metric for metric, name in metric_names.items()}, by, groups
    )
    group_key = [*by, "checked_rows"]
    results_df = metrics_df.select(
        *group_key,
        F.stack(F.lit(len(check_constraints)), *stack_args).alias(*result_columns),
    )

    passed = F.col("metric").isNotNull() & F.col("_met").eqNullSafe(True)
    check_passed = F.every(passed).over(Window.partitionBy(*group_key, "check_name"))
    severity = F.array_position(F.lit([SUCCESS, WARNING, ERROR]), F.col("check_status"))
    suite_status = F.max_by("check_status", severity).over(
        Window.partitionBy(group_key)
    )
    return (
        results_df.withColumn("constraint_status", status(passed))
        .withColumn("constraint_message", _constraint_message())
        .withColumn("check_status", status(check_passed, F.col("check_level")))
        .withColumn("suite_status", suite_status)
        .drop("_met")
    )


def _constraint_message() -> Column:
    return (
        F.when(F.col("constraint_status") == SUCCESS, "")
        .when(F.col("metric").isNull(), "There was nothing to measure")
        .otherwise(F.format_string("The measured value %s is not acceptable", "metric"))
    )
