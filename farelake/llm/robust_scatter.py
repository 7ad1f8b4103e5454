"""Per-group minimum covariance determinant (MCD) estimation using built-in functions.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors with the
smallest covariance determinant. It is found by concentration steps (C-steps), which refit on the
vectors nearest to the previous estimate (Rousseeuw and Van Driessen, Technometrics 1999). A variance
floor keeps the matrix invertible when a feature is nearly constant (Boudt et al., 2020).

Each step is one scan. Tasks aggregate moments by group and distance bin, and the nearest vectors
are selected from those aggregates, so no group is sorted or shuffled to a single task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.frames import alias_columns
from farelake.operators.joins import lookup_join
from farelake.runtime.workspace import materialize

log = logging.getLogger(__name__)

GROUPS_PER_TASK = 2_000
# Bins are 0.3% wide at the previous step's cutoff and get wider further from it.
DISTANCE_BIN_SQL = "round(3 * asinh(100 * ln((distance + 1e-9) / (cut + 1e-9))))"


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of ``(chi-squared / dof) ** (1 / 3)``."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the squared Mahalanobis distance covering ``probability`` of Gaussian vectors."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def consistency_factor(support: float, n_dims: int) -> float:
    """Return the covariance correction for using the nearest ``support`` of Gaussian vectors."""
    cutoff = chi_squared_quantile(support, n_dims)
    return support / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (cutoff / (n_dims + 2)) ** (1 / 3)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}]"
        f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0D)")


def _array_sql(items) -> str:
    return f"array({', '.join(items)})"


def _matrix_inverse_sql(matrix: str, size: int) -> str:
    """Build Gauss-Jordan SQL for the inverse ``m`` and ``log_det`` of a positive definite matrix."""
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('m', {matrix}, 'log_det', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (line, i) -> transform(line, (cell, j) -> CASE
                WHEN i = k AND j = k THEN 1 / cell
                WHEN i = k THEN cell / s.m[k][k]
                WHEN j = k THEN -cell / s.m[k][k]
                ELSE cell - line[k] * s.m[k][j] / s.m[k][k] END)),
            'log_det', s.log_det + ln(s.m[k][k])))"""


def _initial_estimates(vectors: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Compute two initial estimates per group: median with IQR, and mean with standard deviation."""
    dims = range(len(min_stddevs))
    aggregations = {"members": F.count("*")}
    for i, min_stddev in enumerate(min_stddevs):
        value = F.col("vector")[i]
        bin_width = min_stddev / 8
        # Rounding bounds the number of distinct values in the aggregation buffer.
        aggregations[f"q{i}"] = F.percentile(
            F.rint(value / bin_width) * bin_width, [0.25, 0.5, 0.75]
        )
        aggregations[f"mean{i}"], aggregations[f"spread{i}"] = F.avg(
            value
        ), F.stddev_pop(value)

    def build_estimate_sql(name: str, centre: str, scale: str) -> str:
        inverse = [
            f"1 / (pow({scale.format(i=i)}, 2) + {min_stddevs[i] ** 2}D)" for i in dims
        ]
        precision = _array_sql(
            _array_sql(inverse[i] if i == j else "0D" for j in dims) for i in dims
        )
        centres = _array_sql(centre.format(i=i) for i in dims)
        return f"named_struct('start', '{name}', 'centre', {centres}, 'precision', {precision})"

    estimates = [
        build_estimate_sql("median", "q{i}[1]", "(q{i}[2] - q{i}[0]) / 1.349"),
        build_estimate_sql("mean", "mean{i}", "spread{i}"),
    ]
    defaults = [f"{len(min_stddevs)}D AS cut", "double('inf') AS log_det"]
    group_stats = vectors.groupBy("group").agg(*alias_columns(aggregations))
    return group_stats.selectExpr(
        "group", "members", f"inline({_array_sql(estimates)})", *defaults
    )


def _concentration_step(
    vectors: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit on the nearest vectors, giving partial weight to the bin that contains the cutoff."""
    n_dims = len(min_stddevs)
    dims = range(len(min_stddevs))
    moments = {f"m{i}": f"vector[{i}]" for i in dims}
    for i, j in combinations_with_replacement(dims, 2):
        moments[f"m{i}_{j}"] = f"vector[{i}] * vector[{j}]"

    def build_covariance_sql(i: int, j: int) -> str:
        raw_cov = f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        return f"{consistency_factor(support, n_dims)}D * {raw_cov} + {(i == j) * min_stddevs[i] ** 2}D"

    fit_keys = ["group", "start", "members", "log_det"]
    count = F.col("count")
    selected_count = F.col("taken")
    preceding_count = (
        F.sum(count).over(Window.partitionBy("group", "start").orderBy("shell")) - count
    )
    matrix = _array_sql(
        _array_sql(build_covariance_sql(i, j) for j in dims) for i in dims
    )
    return (
        lookup_join(vectors, estimates, ["group"], "id")
        .withColumn("distance", squared_mahalanobis_distance(n_dims))
        .groupBy(*fit_keys, F.expr(DISTANCE_BIN_SQL).alias("shell"))
        .agg(
            F.count("*").alias("count"),
            F.max("distance").alias("reach"),
            *(F.expr(f"avg({product}) AS {name}") for name, product in moments.items()),
        )
        .withColumn(
            "taken",
            F.least(count, F.ceil(F.col("members") * support) - preceding_count),
        )
        .filter(selected_count > 0)
        .groupBy(*fit_keys)
        .agg(
            F.max("reach").alias("cut"),
            *(
                F.expr(f"sum(taken * {name}) / sum(taken) AS {name}")
                for name in moments
            ),
        )
        .withColumn("inverse", F.expr(_matrix_inverse_sql(matrix, n_dims)))
        .selectExpr(
            "group",
            "members",
            "start",
            f"{_array_sql(f'm{i}' for i in dims)} AS centre",
            "inverse.m AS precision",
            "cut",
            "log_det - inverse.log_det AS gain",
            "inverse.log_det",
        )
    )


def minimum_covariance_determinant(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 50,
) -> DataFrame:
    """Return ``members`` and the robust ``centre``, ``precision`` and ``log_det`` per ``group``.

    ``vectors`` has an ``id``, a non-null ``group`` and a ``vector`` of finite doubles.
    ``min_stddevs`` gives the minimum standard deviation of each dimension. Every step uses all
    vectors. A fit converges when a step lowers its log determinant by less than ``tolerance``.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    n_partitions = (
        vectors.agg(F.approx_count_distinct("group")).first()[0] // GROUPS_PER_TASK + 1
    )
    active_fits = materialize(
        _initial_estimates(vectors, min_stddevs).coalesce(n_partitions)
    )
    estimates = None
    for _ in range(max_steps):
        updated = materialize(
            _concentration_step(vectors, active_fits, min_stddevs, support).coalesce(
                n_partitions
            )
        )
        estimates = updated if estimates is None else estimates.unionByName(updated)
        active_fits = updated.filter(F.col("gain") >= tolerance)
        if active_fits.isEmpty():
            break
    else:
        log.warning(
            "%d fits were still improving after %d steps",
            active_fits.count(),
            max_steps,
        )
    best = F.min(F.struct("log_det", "centre", "precision")).alias("best")
    best_fits = estimates.groupBy("group", "members").agg(best)
    return materialize(
        best_fits.select("group", "members", "best.*").coalesce(n_partitions)
    )
