"""Built-in check suites: the seven per-batch constraints and the table-level review checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS
from farelake.layouts import DROPOFF, PICKUP, TRIP_KEY
from farelake.operators.zones import BOROUGHS
from farelake.quality.checks import ERROR, FAILURE, SUCCESS, WARNING, Check, verify
from farelake.runtime.task_memory import small_tasks_for
from farelake.runtime.workspace import checkpoint

TRIP_CHECKS = (
    Check(ERROR, "Data Validation - Nullity Checks")
    .is_complete(PICKUP, name="complete_pickup")
    .is_complete(DROPOFF, name="complete_dropoff")
    .is_complete("pulocationid")
    .is_complete("dolocationid"),
    Check(WARNING, "Data Validation - NYC Borough Boundaries")
    .is_contained_in("puborough", BOROUGHS)
    .is_contained_in("doborough", BOROUGHS),
    Check(WARNING, "Data Validation - Duplicates").has_uniqueness(
        TRIP_KEY, name="unique_trip"
    ),
)


def validate_batches(enriched: DataFrame, batches: DataFrame) -> DataFrame:
    """Eagerly run the trip checks on each of ``batches``. A batch with no trips fails them all.

    The uniqueness check keeps every trip key that a task reads or receives in memory, so the number
    of tasks on both sides of its shuffle scales with the input size.
    """
    with small_tasks_for(enriched):
        return checkpoint(verify(enriched, TRIP_CHECKS, BATCH_COLUMNS, batches))


def batch_verdicts(validation: DataFrame) -> DataFrame:
    """Aggregate validation results to one row per batch. Only ``Success`` counts as ``passed``."""
    return (
        validation.groupBy(BATCH_COLUMNS)
        .agg(
            F.max("checked_rows").alias("checked_rows"),
            F.count_if(F.col("constraint_status") == FAILURE).alias(
                "failed_constraints"
            ),
            F.max("suite_status").alias("status"),
        )
        .withColumn("passed", F.col("status") == SUCCESS)
    )


def build_review_checks(
    measure_col: str, required_col: str, code_col: str, allowed_values: Sequence
) -> list[Check]:
    """Build one constraint of each type, at both severity levels, for an initial table review.

    Args:
        measure_col: A numeric column whose minimum should be exactly 0.
        required_col: A column that should have no nulls.
        code_col: A column whose values should be unique and in ``allowed_values``.
        allowed_values: The valid values for ``code_col``.
    """
    return [
        Check(level, name)
        .has_size(lambda row_count: row_count >= 3)
        .has_min(measure_col, lambda min_value: min_value == 0, name="min")
        .is_complete(required_col, name="complete")
        .is_unique(code_col, name="unique")
        .is_contained_in(code_col, allowed_values, name="contained_in")
        .is_non_negative(measure_col, name="non_negative")
        for level, name in [(ERROR, "Review Check"), (WARNING, "Review Check 2")]
    ]
