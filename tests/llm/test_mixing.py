"""Test Pfair source mixing against a slot-by-slot reference scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from farelake.llm.mixing import (
    mix_sources,
    build_period_schedule,
    tempered_weights,
    to_integer_shares,
)
from farelake.runtime.session import scoped_settings
from tests.llm.support import assert_native_plan, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]
    )


def earliest_deadline_first(weights, num_slots):
    rates = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    slot_counts = Counter()
    for slot in range(num_slots):
        released = [
            name for name, rate in rates.items() if slot_counts[name] // rate <= slot
        ]
        selected = min(
            released,
            key=lambda name: (math.ceil((slot_counts[name] + 1) / rates[name]), name),
        )
        slot_counts[selected] += 1
        assert all(
            abs(slot_counts[name] - rate * (slot + 1)) < 1
            for name, rate in rates.items()
        )
        yield selected


def test_blocks_follow_earliest_deadline_first_with_lag_under_one_block(spark):
    weights = {"hot": 13, **{f"small{n}": 1 + n % 2 for n in range(7)}}
    docs_df = make_corpus(spark, {"hot": 500, **dict.fromkeys(list(weights)[1:], 30)})
    mixed_df = mix_sources(docs_df, weights, block_size=3)
    assert_native_plan(mixed_df)
    assert (
        mixed_df.filter("slot < release OR slot >= deadline").isEmpty()
        and mixed_df.count() == 710
    )

    actual = collect_sorted_rows(
        mixed_df.filter("selected"), "position", "source", "doc_id"
    )
    expected_order = [
        source for source in earliest_deadline_first(weights, 5 * 23) for _ in range(3)
    ]
    assert [row[:2] for row in actual] == list(enumerate(expected_order))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mix_sources(docs_df.repartition(5), weights, block_size=3).filter(
            "selected"
        )
        assert collect_sorted_rows(rerun_df, "position", "source", "doc_id") == actual


def test_small_source_can_be_repeated_and_weighted_by_size(spark):
    docs_df = make_corpus(spark, {"books": 4, "web": 100})
    docs_df = docs_df.selectExpr("*", "if(doc_id < 4, 5, NULL) AS n")
    mixed_df = mix_sources(
        docs_df, {"books": 0.5, "web": 0.5}, block_size=10, size_column="n", epochs=3
    )
    counts = Counter(
        collect_sorted_rows(mixed_df.filter("selected"), "source", "epoch")
    )
    assert counts == {("books", 0): 4, ("books", 1): 4, ("books", 2): 4, ("web", 0): 60}


def test_mixing_handles_edge_case_rows_and_weights(spark):
    rows = [(1, None, None, "a")] * 2 + [
        (None, "", None, None),
        (3, "x" * 10**6, None, "other"),
    ]
    rows.append((4, "", None, "off"))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "slot", "row", "draw", "key"
    )
    mixed_df = mix_sources(
        docs_df, {"a": 1, None: 1, "off": 0, "absent": 5}, block_size=1
    )
    assert collect_sorted_rows(mixed_df.filter("selected"), "position", "weight") == [
        (n, 0.5) for n in range(4)
    ]
    assert collect_sorted_rows(
        mixed_df.filter("NOT selected"), "source", "slot", "row"
    ) == [("off", None, "extra")]


def test_tempered_weights_downsample_only_large_sources_and_keep_small_ones_separate(
    spark,
):
    sizes = {"hot": 1600, "a": 100, "b": 100, None: 2, "t1": 1, "t2": 1}
    assert dict(tempered_weights(make_corpus(spark, sizes)).collect()) == {
        **sizes,
        "hot": 1138,
    }


def test_long_tail_is_preserved_and_dominant_source_is_downsampled(spark):
    sizes = {"hot": 3000, **{f"small{n}": 3 for n in range(2000)}}
    docs_df = make_corpus(spark, sizes)
    mixed_df = mix_sources(docs_df, tempered_weights(docs_df))
    assert_native_plan(mixed_df)
    actual = mixed_df.filter("selected").collect()
    assert Counter(row.source for row in actual) == {**sizes, "hot": 141}
    assert all(row.release <= row.slot < row.deadline for row in actual)
    assert (
        len({row.position for row in actual}) == len(actual)
        and mixed_df.count() == 9000
    )


@pytest.mark.parametrize("stretch", [7, 512])
def test_chunked_schedule_matches_sequential_earliest_deadline_first(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr("farelake.llm.mixing.STRETCH", stretch)
    shares = [701, 150, 37, 11, 3, 2, 1]
    member_counts = [1, 2, 3, 1, 5, 4, 9]
    weights = {
        (stream, n): share
        for stream, share in enumerate(shares)
        for n in range(member_counts[stream])
    }
    actual = collect_sorted_rows(
        build_period_schedule(spark, shares, member_counts), "phase", "stream", "turn"
    )
    expected = list(enumerate(earliest_deadline_first(weights, sum(weights.values()))))
    assert [
        (slot, (stream, turn % member_counts[stream])) for slot, stream, turn in actual
    ] == expected


def test_quotas_handle_edge_case_sources_and_epochs_without_auto_broadcast(spark):
    docs_df = make_corpus(spark, {None: 5, "": 9, "short": 2, "off": 1, "unlisted": 1})
    quota_rows = [(None, 7), ("", 3), ("short", 50), ("off", 0), ("absent", 4)]
    quotas_df = make_df(spark, quota_rows, source="string", quota="bigint")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = mix_sources(docs_df, quotas_df, epochs=2).collect()
    assert Counter(row.source for row in actual if row.selected) == {
        None: 7,
        "": 3,
        "short": 4,
    }
    assert {row.source for row in actual if row.slot is None} == {"off", "unlisted"}


def test_integer_shares_are_exact_within_period_limit():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1, 1e-9]) == [4096, 1]


def test_empty_input_returns_empty_mixture_and_negative_weights_are_rejected(spark):
    empty_df = documents(spark, [])
    assert collect_sorted_rows(mix_sources(empty_df, tempered_weights(empty_df))) == []
    with pytest.raises(ValueError):
        mix_sources(empty_df, {"a": -1})
