"""Test reply trees against a recursive traversal, and template round trips, on synthetic chats."""

from random import Random

import pytest
from pyspark.sql import functions as F

from farelake.llm.chat_template import ChatTemplate
from farelake.llm.reply_trees import format_reply_trees, format_turn_logs
from tests.llm.support import (
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TEMPLATE = ChatTemplate()


def messages(spark, rows):
    id_columns = dict.fromkeys(["conv_id", "message_id", "parent_id"], "bigint")
    df = make_df(
        spark, rows, **id_columns, role="string", text="string", score="double"
    )
    return with_conflicting_columns(df, "node", "branch", "depth", "formatted")


def make_turn_log(spark, rows):
    df = make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return with_conflicting_columns(df, "score", "message_id", "position")


def collect_texts_by_branch(chats_df):
    return collect_sorted_rows(
        chats_df, "conv_id", "branch", TEMPLATE.read_turns(F.col("formatted"))["text"]
    )


def test_branch_ranking_matches_recursive_traversal(spark):
    rng, rows, expected = Random(0), [], []
    for conv_id in range(6):
        parents = [None] + [rng.randint(max(0, n - 3), n) for n in range(8 * conv_id)]
        scores = [rng.randint(-2, 2) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", str(n), scores[n])
            for n, parent in enumerate(parents)
        ]

        def get_path(node):
            return [] if node is None else [*get_path(parents[node]), node]

        paths = [get_path(n) for n in range(len(parents)) if n not in parents]
        paths.sort(
            key=lambda path: (-sum(scores[n] for n in path), -len(path), path[-1])
        )
        expected += [
            (conv_id, rank, list(map(str, path)))
            for rank, path in enumerate(paths[:3], 1)
        ]
    chats_df = format_reply_trees(messages(spark, rows), branches=3)
    assert collect_texts_by_branch(chats_df) == expected
    assert_native_plan(chats_df)


def test_reply_trees_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "again", float("nan")),
        (1, 2, 1, "assistant", "again", float("nan")),
        (1, 3, 3, None, None, -1.0),
        *((2, n, (n + 1) % 3, "user", "cycle", 1.0) for n in range(4)),
        (None, None, 1, "user", "no ids", 0.0),
        (None, 1, None, "user", "root", 0.0),
    ]
    actual = collect_texts_by_branch(
        format_reply_trees(messages(spark, rows), branches=None)
    )
    assert actual == [
        (1, 1, ["orphan", "again"]),
        (1, 2, [""]),
        (None, 1, ["root", "no ids"]),
    ]


def test_arbitrary_turns_round_trip_with_loss_mask(spark):
    rng = Random(1)
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|role|>",
        "é😀",
        "\n",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "</s>", ""]
    input_turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(400)
    ]
    input_turns.append(("assistant", generate_text(0, 50_000)))
    chats_df = format_turn_logs(
        make_turn_log(spark, [(n // 4, n, *turn) for n, turn in enumerate(input_turns)])
    )
    parsed_turns = TEMPLATE.read_turns(F.col("formatted"))
    loss_texts = TEMPLATE.read_loss_texts(F.col("formatted"), F.col("loss_spans"))
    actual = collect_sorted_rows(
        chats_df, "conv_id", parsed_turns["role"], parsed_turns["text"], loss_texts
    )
    assert [
        turn for _, *roles_and_texts, _ in actual for turn in zip(*roles_and_texts)
    ] == input_turns
    assert [text for row in actual for text in row[3]] == [
        text for role, text in input_turns if role == "assistant"
    ]


def test_turn_log_keeps_all_rows_in_deterministic_order(spark):
    rows = [(1, None, "user", None), (1, 5, "assistant", "é</s>")] + [
        (1, 0, "user", "hi")
    ] * 2
    (chat,) = format_turn_logs(make_turn_log(spark, rows)).collect()
    assert chat.formatted == (
        "<|role|>user<|text|>hi</s><|role|>user<|text|>hi</s>"
        "<|role|>assistant<|text|>é<\\/s></s><|role|>user<|text|></s>"
    )
    assert chat.loss_spans == [(77, 7)]


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted_rows(format_reply_trees(messages(spark, []))) == []


def test_template_with_ambiguous_markers_is_rejected():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>")
