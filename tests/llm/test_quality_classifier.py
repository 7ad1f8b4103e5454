"""Test the byte-level quality classifier: gradients, long-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pytest

from farelake.llm.byte_network import (
    CHUNK_BYTES,
    WIDTH,
    ByteNetwork,
    split_into_chunks,
    encode_with_repeat_flags,
)
from farelake.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    training_sample,
)
from farelake.llm.queries import quality_scores
from farelake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def network():
    clean_texts = [generate_text(seed, 120).encode() for seed in range(40)]
    # Synthetic low-quality examples.
    noisy_texts = [text.replace(b" ", b"$$ ") for text in clean_texts]
    return ByteNetwork.fit(clean_texts + noisy_texts, [1] * 40 + [0] * 40, steps=40)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, counts = split_into_chunks([b"before", text])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:]]
    assert counts.tolist() == [1, len(text_chunks)] and text_chunks
    assert all(
        any(text[i : i + WIDTH] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_repeat_flag_requires_eight_repeated_bytes():
    (symbols,) = encode_with_repeat_flags(
        split_into_chunks([b"abcdefgh-abcdefg+abcdefgh" + bytes(range(231))])[0]
    )
    assert np.flatnonzero(symbols >= 256).tolist() == [17]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = ByteNetwork.untrained().weights
    weights = {
        name: value + rng.normal(0, 0.2, value.shape)
        for name, value in initial_weights.items()
    }
    texts = [b"", rng.bytes(90), rng.bytes(900)]
    labels = np.array([1, 0, 1])
    gradient = ByteNetwork(weights).gradient(texts, labels)

    def compute_loss(name, delta):
        scores = ByteNetwork({**weights, name: weights[name] + delta}).predict(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, value in weights.items():
        step = rng.normal(0, 1e-7, value.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_difference == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-3, abs=1e-14
        )


def test_end_of_long_text_affects_score(network):
    clean_text = generate_text(1, 50_000).encode()
    clean_score, noisy_score = network.predict(
        [clean_text, clean_text + b" ba$$" * 2000]
    )
    assert noisy_score < clean_score
    assert network.predict([b"other", clean_text])[1] == pytest.approx(
        clean_score, abs=1e-12
    )


def test_held_out_documents_are_classified_accurately(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, tables_dir, "labels")
    rows = quality_scores(spark, tables_dir).join(labels_df, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert len(is_correct) >= 5 and np.mean(is_correct) >= 0.95


def test_edge_case_rows_are_scored_without_shuffle(spark, network):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "a"), (None, "a")]), "Score"
    )
    scored_df = score_quality(docs_df, network)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] and scores[3] == scores[-1] == scores[-2]
    assert (
        all(0 <= score <= 1 for score in scores)
        and len(scores) == len(EDGE_CASE_TEXTS) + 2
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and "dotted.name" in scored_df.columns
    )
    assert collect_sorted_rows(score_quality(documents(spark, []), network)) == []


def test_scores_default_to_one_half_without_valid_labels(spark):
    labels_df = make_df(
        spark, [(0, None), (None, 1), (9, 1), (1, 7)], doc_id="bigint", quality="bigint"
    )
    network = fit_quality_classifier(documents(spark, ["a", "b"]), labels_df)
    assert network.predict([b"", b"anything"]).tolist() == [0.5, 0.5]


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df = spark.range(400).selectExpr(
        "id % 200 AS id", "binary(repeat('x', 10)) AS text"
    )
    labels_df = spark.range(400).selectExpr("id % 200 AS id", "id % 2 AS label")
    assert (
        training_sample(texts_df, labels_df, max_rows=50, max_bytes=10_000).count()
        == 50
    )
    assert (
        training_sample(texts_df, labels_df, max_rows=50, max_bytes=400).count() == 40
    )
