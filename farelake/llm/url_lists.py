"""Evaluate captured URLs against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Captures are matched to entries with
equi-joins on host and path, and an as-of condition selects the interval containing the fetch time.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.binding import let
from farelake.functions.names import column
from farelake.llm.columns import text_or_empty
from farelake.operators.joins import lookup_join
from farelake.runtime.files import decode_uri
from farelake.runtime.workspace import materialize

# Supported actions in ascending order of precedence, used to break ties.
ACTIONS = ["remove", "allow", "block"]
VERDICT_COLUMNS = ["blocked", "list_name", "pattern", "valid_from", "valid_to"]
MAX_HOST_LENGTH = 253
# Matches an optional scheme and user, the host, an optional port, and the path.
URL_PATTERN = (
    r"^\s*+(?:[a-zA-Z][a-zA-Z0-9+.-]*+:(?=[/\\]))?[/\\]*+(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)(?::\d*+)?([^?#]*+)"
)


def host_labels(url: Column) -> Column:
    """Return a URL's lowercase host labels, or an empty array if the host is missing or too long for DNS."""
    host = F.lower(F.regexp_extract(url, URL_PATTERN, 1))
    return let(
        host,
        lambda hostname: F.when(F.length(hostname) > MAX_HOST_LENGTH, F.array())
        .when(hostname.rlike(r"^(\[.*|[0-9.]+)$"), F.array(hostname))
        .otherwise(F.array_remove(F.split(hostname, r"\."), "")),
    )


def path_segments(url: Column) -> Column:
    """Return a URL's percent-decoded path segments, with ``.`` and ``..`` resolved."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve_parent_segments(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    decoded = decode_uri(F.trim(F.regexp_extract(url, URL_PATTERN, 2)))
    return let(
        F.filter(F.split(decoded, r"[/\\]"), lambda x: ~x.isin("", ".")),
        resolve_parent_segments,
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``action``, ``valid_from`` and ``valid_to`` per ``list_name``, ``host`` and ``path``.

    Each entry has a ``list_name``, a ``pattern`` such as ``example.com/ads``, an ``action`` and an
    ``effective_at`` timestamp. It is valid until the list's next entry for that pattern, or is
    open-ended if there is none. A null timestamp means no lower bound. Entries with no host or
    an unknown action are ignored.
    """
    rule_key = ["list_name", "host", "path"]
    pattern = text_or_empty("pattern")
    min_timestamp = F.lit("0001-01-01").cast("timestamp_ntz")
    changes = materialize(
        entries.select(
            text_or_empty("list_name").alias("list_name"),
            F.array_join(F.array_remove(host_labels(pattern), "*"), ".").alias("host"),
            path_segments(pattern).alias("path"),
            F.coalesce(
                F.col("effective_at").cast("timestamp_ntz"), min_timestamp
            ).alias("valid_from"),
            F.array_position(F.lit(ACTIONS), F.lower(text_or_empty("action"))).alias(
                "strength"
            ),
        )
        .filter((F.col("host") != "") & (F.col("strength") > 0))
        .groupBy(*rule_key, "valid_from", F.to_date("valid_from").alias("day"))
        .agg(F.max("strength").cast("int").alias("strength"))
    )
    # Sort within each day and then across days to avoid sorting a rule's full history in one window.
    change_days = changes.groupBy(*rule_key, "day").agg(
        F.min("valid_from").alias("first")
    )
    next_day_change = F.lead("first").over(Window.partitionBy(rule_key).orderBy("day"))
    same_day_change = F.lead("valid_from").over(
        Window.partitionBy(*rule_key, "day").orderBy("valid_from")
    )
    return (
        changes.join(
            change_days.withColumn("next_day", next_day_change), [*rule_key, "day"]
        )
        .withColumn("valid_to", F.coalesce(same_day_change, "next_day"))
        .withColumn("action", F.element_at(F.lit(ACTIONS), F.col("strength")))
        .filter(F.col("action") != "remove")
        .select(*rule_key, "action", "valid_from", "valid_to")
    )


def _explode_lookup_keys(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each ``fetch`` into join keys: listed host suffixes and path prefixes at listed depths."""

    def build_host_suffixes(labels: Column) -> Column:
        size = F.size(labels)
        return F.transform(
            labels, lambda _, i: F.array_join(F.slice(labels, i + 1, size), ".")
        )

    def build_path_prefixes(path: Column) -> Column:
        return F.transform("depths", lambda depth: F.slice(path, 1, depth))

    url = F.col("fetch.url")
    host_depths = materialize(
        intervals.groupBy("host").agg(F.collect_set(F.size("path")).alias("depths"))
    )
    hosts = fetches.withColumn(
        "host", F.explode(let(host_labels(url), build_host_suffixes))
    )
    return lookup_join(hosts, host_depths, ["host"], "fetch").select(
        "fetch",
        "host",
        F.explode(F.array_distinct(let(path_segments(url), build_path_prefixes))).alias(
            "path"
        ),
        F.to_date("fetch.time").alias("day"),
    )


def _join_active_entries(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join fetches to rules, comparing only the intervals that overlap the fetch date."""
    day = F.col("day")
    fetch_time = F.col("fetch.time")
    valid_to = F.col("valid_to")
    fetch_days = lookup_keys.select("host", "path", "day").distinct()
    daily_intervals = lookup_join(
        fetch_days, intervals, ["host", "path"], "day"
    ).filter(
        (F.to_date("valid_from") <= day)
        & (valid_to.isNull() | (day <= F.to_date(valid_to)))
    )
    candidates = lookup_join(
        lookup_keys, materialize(daily_intervals), ["host", "path", "day"], "fetch"
    )
    return candidates.filter(
        (F.col("valid_from") <= fetch_time)
        & (valid_to.isNull() | (fetch_time < valid_to))
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the highest-precedence matching entry to each capture.

    A pattern also matches subdomains of its host and subpaths of its path, by whole segments.
    Entries active at fetch time are ranked by longest host, then longest path, then block over
    allow, then descending list name. Intervals are start-inclusive and end-exclusive. Timestamps
    are compared without conversion, so both tables must use the same time zone.

    A capture with no active entry, such as one with a null or malformed URL, is not blocked and has
    null entry columns. A capture with no timestamp uses the latest state of the lists. URLs are
    never truncated, and duplicate rows are preserved. Input columns pass through, except those in
    ``VERDICT_COLUMNS``, which are replaced. Empty lists block nothing, and empty ``captures``
    produce an empty result.
    """
    max_timestamp = F.lit("9999-12-31").cast("timestamp_ntz")
    fetch_time = F.coalesce(column(time_column).cast("timestamp_ntz"), max_timestamp)
    fetch = F.struct(text_or_empty(url_column).alias("url"), fetch_time.alias("time"))
    rows = captures.drop(*VERDICT_COLUMNS).select(
        F.struct("*").alias("row"), fetch.alias("fetch")
    )

    intervals = materialize(build_validity_intervals(entries))
    lookup_keys = materialize(
        _explode_lookup_keys(rows.select("fetch").distinct(), intervals)
    )
    entry = F.struct(
        F.length("host").alias("host_length"),
        F.size("path").alias("depth"),
        (F.col("action") == "block").alias("blocked"),
        "list_name",
        F.concat_ws("/", "host", "path").alias("pattern"),
        "valid_from",
        "valid_to",
    )
    best_matches = (
        _join_active_entries(lookup_keys, intervals)
        .groupBy("fetch")
        .agg(F.max(entry).alias("entry"))
    )
    salted_rows = rows.withColumn("spread", F.xxhash64(F.col("row").cast("string")))
    return lookup_join(
        salted_rows, materialize(best_matches), ["fetch"], "spread", "left"
    ).select(
        "row.*",
        F.coalesce("entry.blocked", F.lit(False)).alias("blocked"),
        *(f"entry.{name}" for name in VERDICT_COLUMNS[1:]),
    )
