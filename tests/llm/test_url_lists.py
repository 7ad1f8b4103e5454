"""Test the point-in-time URL list join against a changelog replay. All hosts and lists are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest

from farelake.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from farelake.runtime.session import scoped_settings
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def hour(offset):
    return None if offset is None else datetime(2024, 3, 9) + timedelta(hours=offset)


def entries(spark, rows):
    string_columns = dict.fromkeys(["list_name", "pattern", "action"], "string")
    timestamped_rows = [(*row[:3], hour(row[3])) for row in rows]
    return with_conflicting_columns(
        make_df(
            spark, timestamped_rows, **string_columns, effective_at="timestamp_ntz"
        ),
        "host",
        "day",
    )


def captures(spark, rows):
    timestamped_rows = [
        (page_id, url, hour(fetch_hour))
        for page_id, (url, fetch_hour) in enumerate(rows)
    ]
    df = make_df(
        spark,
        timestamped_rows,
        page_id="bigint",
        url="string",
        fetched_at="timestamp_ntz",
    )
    return with_conflicting_columns(df, "Blocked", "fetch", "row", "host")


def reference_url_lookup(list_entries, url, fetch_hour):
    latest_actions = {}
    for list_name, pattern, action, effective_hour in sorted(
        list_entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if effective_hour <= fetch_hour:
            latest_actions[list_name, pattern] = action
    host, _, path = url.partition("/")
    matches = [(0, 0, False, None, None)]
    for (list_name, pattern), action in latest_actions.items():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        if f".{host}".endswith(f".{domain}") and path_matches and action != "remove":
            matches.append(
                (len(domain), pattern.count("/"), action == "block", list_name, pattern)
            )
    return max(matches)[2:]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_block_decisions_match_changelog_replay(spark, broadcast_limit):
    rng = Random(0)

    def random_url():
        host = rng.choice(["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"])
        return host + rng.choice(["", "", "/ads", "/ads/x", "/adsx"])

    hours, choice = range(0, 120, 6), rng.choice
    list_entries = [
        (choice("pq"), random_url(), choice(ACTIONS), choice(hours)) for _ in range(90)
    ]
    fetches = [(random_url(), rng.choice(hours)) for _ in range(600)]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result_df = apply_url_lists(
            captures(spark, fetches), entries(spark, list_entries)
        )
        actual = collect_sorted_rows(
            result_df, "page_id", "blocked", "list_name", "pattern"
        )
    assert actual == [
        (page_id, *reference_url_lookup(list_entries, *fetch))
        for page_id, fetch in enumerate(fetches)
    ]
    assert_native_plan(result_df)


def test_handles_obfuscated_and_malformed_urls(spark):
    list_entries = [
        (None, "*.Bad.test", "BLOCK", None),
        ("p", "ok.test/ads/", "block", 0),
        ("p", "[::1]", "block", 0),
        ("p", "0.1", "block", 0),
        ("p", "late.test", "block", 9),
        ("p", None, "block", 0),
        ("p", "ok.test", None, 0),
    ]
    blocked_urls = [
        " HTTPS://ok.test@WWW.bad.TEST.:8080/?q#f",
        "http://bad.test\\@ok.test/",
        "//ok.test//x/../%61ds/./y%20z",
        "http://ok.test/%61ds/100%",
        "http://[::1]:80/",
        "http://ok.test/ads" + "/x" * 50_000,
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://bad.test@ok.test/ADS",
        "http://10.0.0.1/",
        "a." * 9000,
    ]
    fetches = [
        *((url, 1) for url in blocked_urls),
        ("late.test", None),
        ("late.test", 8),
    ]
    captures_df = captures(spark, fetches + [(url, 1) for url in allowed_urls])
    result_df = apply_url_lists(
        captures_df.union(captures_df), entries(spark, list_entries)
    )
    expected = [True] * 2 * (len(blocked_urls) + 1) + [False] * 2 * (
        len(allowed_urls) + 1
    )
    assert [
        is_blocked
        for _, is_blocked in collect_sorted_rows(result_df, "page_id", "blocked")
    ] == expected
    assert {"fetch", "row", "dotted.name"} < set(result_df.columns)


def test_validity_interval_ends_at_next_entry_for_same_pattern(spark):
    changes = [("block", 1), ("block", 1), ("remove", 3), ("allow", 50), ("block", 50)]
    intervals_df = build_validity_intervals(
        entries(spark, [("p", "a.test", *change) for change in changes])
    )
    actual = collect_sorted_rows(intervals_df, "valid_from", "valid_to", "action")
    assert actual == [(hour(1), hour(3), "block"), (hour(50), None, "block")]


def test_handles_empty_captures_or_list_entries(spark):
    captures_df = captures(spark, [("a.test", 0)])
    assert collect_sorted_rows(
        apply_url_lists(captures_df, entries(spark, [])), "blocked"
    ) == [(False,)]
    entries_df = entries(spark, [("p", "a.test", "block", 0)])
    assert collect_sorted_rows(apply_url_lists(captures_df.limit(0), entries_df)) == []
