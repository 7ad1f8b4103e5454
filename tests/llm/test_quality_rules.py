"""Test the quality rules, checking text statistics and robust estimates against reference code."""

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from farelake.llm.quality_rules import apply_quality_rules
from farelake.llm.robust_scatter import (
    consistency_factor,
    minimum_covariance_determinant,
)
from farelake.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_text_statistics_match_reference(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "|\r\n"], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a " * 8,
        "a " * 9,
        generate_text(1, 30_000) + " " + generate_text(1, 50),
        *random_texts,
    ]
    stats_df = documents(spark, texts).select(
        "doc_id", text_statistics(F.col("text")).alias("s")
    )
    expected = [(i, *reference_statistics(text)) for i, text in enumerate(texts)]
    assert collect_sorted_rows(stats_df, "doc_id", "s.*") == expected


def test_mcd_estimate_matches_exact_concentration_steps(spark):
    rng = np.random.default_rng(0)
    stddev_floors = [0.05] * 3
    points = rng.normal(size=(2000, 3)) @ [[1, 0.8, 0], [0, 0.6, 0.3], [0, 0, 1]]
    points[:400] += [6, -6, 0]
    subset = points[400:]
    for _ in range(60):
        scatter = (
            consistency_factor(0.75, 3) * np.cov(subset.T, bias=True)
            + np.diag(stddev_floors) ** 2
        )
        offsets = points - subset.mean(axis=0)
        subset = points[
            np.argsort((offsets @ np.linalg.inv(scatter) * offsets).sum(axis=1))[:1500]
        ]

    points_df = make_df(spark, points.tolist(), x="double", y="double", z="double")
    vectors_df = points_df.selectExpr(
        "x AS id", "'all' AS group", "array(x, y, z) AS vector"
    )
    (actual,) = minimum_covariance_determinant(
        vectors_df, stddev_floors, tolerance=0.002
    ).collect()
    assert np.allclose(actual.centre, subset.mean(axis=0), atol=0.05)
    assert np.allclose(np.linalg.inv(actual.precision), scatter, atol=0.1)
    assert np.isclose(actual.log_det, -np.linalg.slogdet(actual.precision)[1])
    assert abs(actual.log_det - np.linalg.slogdet(scatter)[1]) < 0.02


def test_outliers_are_detected_per_source(spark):
    def generate_noisy_text(seed):
        # Synthetic low-quality text: the same prose with a symbol before every space.
        return generate_text(seed).replace(" ", "# ")

    web_rows = [(n, generate_text(n, 100 + 5 * n), "en", "web") for n in range(60)]
    noisy_rows = [(100 + n, generate_noisy_text(n), "en", "web") for n in range(12)]
    code_rows = [(200 + n, generate_noisy_text(n), None, None) for n in range(55)]
    rare_rows = [
        (300, generate_text(1), "en", "rare"),
        (301, generate_noisy_text(1), "en", "rare"),
    ]
    boundary_rows = [(400 + n, generate_text(7, 19 + n), "en", "web") for n in range(2)]
    edge_case_rows = [
        (500, None, "en", "web"),
        (501, "a b " * 40, "xx", "yy"),
        (None, *web_rows[0][1:]),
        web_rows[0],
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            web_rows
            + noisy_rows
            + code_rows
            + rare_rows
            + boundary_rows
            + edge_case_rows,
        ),
        "kept",
        "vector",
    )
    result_df = apply_quality_rules(docs_df)
    assert_native_plan(result_df)

    actual = collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    assert len(actual) == docs_df.count()
    assert [doc_id for doc_id, failed, _ in actual if failed] == [400, 500, 501]
    rejected_ids = [doc_id for doc_id, _, is_kept in actual if is_kept is not True]
    assert rejected_ids == [*range(100, 112), 301, 400, 500, 501]


def test_quality_rules_handle_empty_and_single_document_input(spark):
    assert collect_sorted_rows(apply_quality_rules(documents(spark, []))) == []
    assert collect_sorted_rows(
        apply_quality_rules(documents(spark, [generate_text(0)])), "kept"
    ) == [(True,)]
