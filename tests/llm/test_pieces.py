"""Test streaming Viterbi against exhaustive search, and token IDs against SentencePiece."""

import struct
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelake.llm.piece_model import PieceModel
from farelake.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, load_model
from farelake.llm.queries import piece_round_trip
from farelake.llm.step_table import StepTable
from farelake.llm.tasks import to_code_points
from farelake.llm.viterbi import StreamingViterbi
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
)
FRAGMENTS = st.sampled_from([" ", "  ", "\n", "a", "the", "ing", "=", "▁"]) | st.text(
    max_size=3
)
fast_settings = settings(deadline=None, database=None, max_examples=200)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        best_index = max(candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[best_index : best_index + 2] = [
            pieces[best_index] + pieces[best_index + 1]
        ]
    return pieces


def generate_random_texts(fragments, count, seed=0):
    rng = Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@fast_settings
@given(VOCABULARIES, st.text("ab", max_size=12))
def test_unigram_segmentation_has_highest_score(vocabulary, text):
    scores = {"a": -3, "b": -4, **vocabulary}
    actual = list(StreamingViterbi(scores, merges=False).segment(text))
    best_score = max(
        sum(map(scores.get, pieces)) for pieces in enumerate_segmentations(text, scores)
    )
    assert "".join(actual) == text and sum(map(scores.get, actual)) == best_score


@fast_settings
@given(VOCABULARIES, st.text("abc", max_size=40))
def test_constrained_segmentation_matches_reference_bpe(vocabulary, text):
    scores = {"a": 0, "b": 0, **vocabulary}
    assert list(
        StreamingViterbi(scores, merges=True).segment(text)
    ) == reference_bpe_merge(text, scores)


def test_pieces_are_emitted_incrementally_from_unbounded_input(encoder):
    pieces = islice(encoder.table.search.segment(cycle("▁the▁information")), 4)
    assert list(pieces) == ["▁the", "▁information"] * 2


@fast_settings
@given(st.lists(FRAGMENTS))
def test_token_ids_match_sentencepiece(encoder, fragments):
    text = "".join(fragments)
    (actual,) = encoder.encode(pa.array([text.encode()])).to_pylist()
    assert actual == encoder.normalizer.encode(text)


def test_batch_encoding_matches_sentencepiece(encoder):
    fragments = [
        " ",
        "\n",
        "\0",
        "the",
        "ing",
        "é",
        "語",
        "🙂",
        "\U0010ffff",
        "=" * 45,
        "7",
    ]
    for seed in range(2):
        texts = generate_random_texts(fragments, 300, seed)
        actual = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
        assert actual == encoder.normalizer.encode(texts)


def test_full_step_table_stays_bounded_without_changing_token_ids(model):
    small_table = StepTable(model, max_steps=500)
    large_table = StepTable(model)
    for seed in range(3):
        words = generate_random_texts("etaoinshr", 200, seed)
        encode_args = to_code_points("".join(words)), np.cumsum([0, *map(len, words)])
        assert small_table.encode(*encode_args) == large_table.encode(*encode_args)
        assert len(small_table.keys) <= 500 + len(words) < len(large_table.keys)


def test_parsed_unigram_model_matches_sentencepiece():
    def serialize_piece(piece, score, piece_type=1):
        body = b"\n%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%s" % (len(body), body)

    scores = {"▁": -2, "a": -3, "b": -3.5, "aa": -4.25, "ab": -5, "▁a": -4.5, "b▁a": -1}
    serialized = serialize_piece(b"<unk>", 0, 2) + b"".join(
        serialize_piece(p.encode(), s) for p, s in scores.items()
    )
    texts = [
        "ab aab  aaa",
        "xy a?!b",
        "a" * 20_001,
        "",
        *generate_random_texts("aab ?!", 300),
    ]
    actual = PieceEncoder(PieceModel.parse(serialized)).encode(
        pa.array(texts, pa.binary())
    )
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, model, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41>",
        " " * 3000,
        "ab" * 5000,
        generate_text(0, 20_000),
        "a",
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "ids"), model
    )
    decoded_df = decode_pieces(encoded_df, model)
    expected = [
        (i, encoder.normalizer.encode(text or ""), text or "")
        for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "text") == expected
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert (
        collect_sorted_rows(
            decode_pieces(encode_pieces(documents(spark, []), model), model)
        )
        == []
    )


def test_decoding_handles_null_control_and_invalid_ids(spark, model):
    # Deliberately invalid input: a truncated UTF-8 sequence and out-of-vocabulary IDs.
    id_arrays_sql = f"NULL, array(1, {model.ids['▁a']}, 2), array({model.byte_ids[0xC3]}, -1, NULL, 99999)"
    ids_df = spark.sql(f"SELECT posexplode(array({id_arrays_sql})) AS (at, ids)")
    actual = collect_sorted_rows(decode_pieces(ids_df, model), "at", "text")
    assert actual == [(0, ""), (1, "a"), (2, "�" + " ⁇ " * 3)]


def test_every_document_round_trips(spark, data_root, corpus):
    actual_df = piece_round_trip(spark, str(data_root / "sf0.001"))
    expected = corpus.sql(
        "SELECT doc_id, sha256(text), true FROM documents ORDER BY 1"
    ).fetchall()
    assert (
        collect_sorted_rows(actual_df, "doc_id", "decoded_sha256", "round_trip")
        == expected
    )
