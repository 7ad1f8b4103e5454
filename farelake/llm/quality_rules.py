"""Quality filtering with fixed rules and outlier detection per language and source.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are converted
to feature vectors and rejected if their Mahalanobis distance from their group's robust estimate is
too large. The estimate tolerates up to 25% outliers in a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.llm.columns import text_or_empty
from farelake.llm.robust_scatter import (
    chi_squared_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from farelake.llm.text_statistics import text_statistics
from farelake.operators.joins import lookup_join
from farelake.runtime.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature expression -> minimum standard deviation. Log and square root transforms make the features
# roughly normal; the smoothing constants limit the effect of one symbol or line in a short text.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / (n_words + 20))": 0.08,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def _rollup_keys(key: Column) -> Column:
    """Return every prefix of a group key, e.g. ``[]``, ``[lang]`` and ``[lang, source]``."""
    return F.transform(
        F.sequence(F.lit(0), F.size(key)), lambda length: F.slice(key, 1, length)
    )


def _select_reference_groups(valid_docs: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``peers`` key to its most specific rollup ``group`` with enough documents."""
    group_sizes = valid_docs.groupBy("peers").count()
    rollups = materialize(
        group_sizes.withColumn("group", F.explode(_rollup_keys(F.col("peers"))))
    )
    eligible_groups = (
        rollups.groupBy("group")
        .agg(F.sum("count").alias("members"))
        .filter((F.col("members") >= min_peers) | (F.size("group") == 0))
    )
    candidates = lookup_join(rollups, eligible_groups, ["group"], "peers")
    return materialize(
        candidates.groupBy("peers").agg(
            F.max_by("group", F.size("group")).alias("group")
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    coverage: float = 0.9999,
    min_peers: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags texts that fail a fixed rule; they have a null distance and are excluded
    from fitting. Other texts are ``kept`` if their distance is within the ``coverage`` quantile for
    normally distributed vectors. A ``by`` group with fewer than ``min_peers`` valid texts falls
    back to the next rollup level: its language, then the whole corpus.

    Null text is treated as empty and fails the fixed rules. Long texts are not truncated. A null
    language or source is a regular grouping value. Duplicate rows and null ids are counted and
    preserved, and identical vectors in a group get the same result. Other columns are ignored.
    Empty input returns an empty result.
    """
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    stats = docs.select(
        column(id_column).alias("id"),
        F.array(*(column(name).cast("string") for name in by))
        .cast("array<string>")
        .alias("peers"),
        F.inline(F.array(text_statistics(text_or_empty(text_column)))),
    )
    features = materialize(
        stats.withColumn("vector", F.when(~failed, F.array(*map(F.expr, FEATURES))))
    )

    valid_docs = features.filter(~failed)
    reference_groups = _select_reference_groups(valid_docs, min_peers)
    rollups = valid_docs.select(
        "id", "vector", F.explode(_rollup_keys(F.col("peers"))).alias("group")
    )
    vectors = materialize(
        lookup_join(
            rollups, reference_groups.select("group").distinct(), ["group"], "id"
        )
    )
    estimates = minimum_covariance_determinant(vectors, list(FEATURES.values()))

    baselines = materialize(
        lookup_join(reference_groups, estimates, ["group"], "peers")
    )
    max_distance = chi_squared_quantile(coverage, len(FEATURES)) ** 0.5
    return (
        lookup_join(features, baselines, ["peers"], "id", "left")
        .withColumn(
            "distance",
            F.when(~failed, F.sqrt(squared_mahalanobis_distance(len(FEATURES)))),
        )
        .select(
            F.col("id").alias(id_column),
            *COUNT_COLUMNS,
            failed.alias("base_failed"),
            (~failed & (F.col("distance") <= max_distance)).alias("kept"),
            "distance",
        )
    )
