"""Interleave sources to target weights with Pfair scheduling, using only built-in functions.

Each source is shuffled and split into blocks. Block ``k`` of a source of weight ``w`` is released
at slot ``floor(k / w)`` and due by slot ``ceil((k + 1) / w)``, and each slot goes to the released
block with the earliest deadline. In every prefix of the mixture, each source then deviates from
its target by less than one block (Baruah, Cohen, Plaxton and Varvel, 1996).

With weights expressed as integer shares of a period, the schedule repeats every period. Only one
period is computed, and each block's slot follows from arithmetic and a join, regardless of corpus
size. With exact quotas, the whole mixture is one period. A period is computed in parallel chunks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.binding import let
from farelake.functions.names import column
from farelake.operators.joins import broadcast_if_small
from farelake.runtime.session import get_shuffle_partitions
from farelake.runtime.workspace import materialize

Weights = Mapping[str | None, float]

# Limits both the resolution and the number of relative weights. Does not apply to quotas.
MAX_PERIOD = 4096
# Chunk size: the number of slots computed per row. Does not affect the result.
STRETCH = 512
SCHEDULE_COLUMNS = [
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
]


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, source_column: str = "source"
) -> DataFrame:
    """Return a ``quota`` per ``source`` that downsamples large sources without upsampling any.

    A source's quota is its share of the corpus weighted by ``documents ** exponent``, rounded up
    and capped at its document count. Every source gets its own quota, including rare and null ones.
    """
    counts = materialize(
        docs.groupBy(column(source_column).cast("string").alias("source")).count()
    )
    # Safe to collect: n documents yield fewer than sqrt(2 n) distinct source sizes.
    size_counts = counts.groupBy(F.col("count").alias("size")).count().collect()
    total_docs = sum(size * num_sources for size, num_sources in size_counts)
    total_weight = math.fsum(
        size**exponent * num_sources for size, num_sources in size_counts
    )
    # Prevent floating-point error from rounding an exact integer up to the next one.
    tempered = F.ceil(
        F.pow("count", F.lit(exponent)) * total_docs / total_weight * (1 - 1e-14)
    )
    return counts.select("source", F.least("count", tempered).alias("quota"))


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to shares of a period, rounding if it would exceed ``MAX_PERIOD``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        MAX_PERIOD,
    )
    return [max(1, round(weight / total * period)) for weight in exact_weights]


def _array_literal(values: Sequence, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _scheduling_window(
    block: Column, share: Column, period: int
) -> tuple[Column, Column]:
    """Return the release time and deadline for a source's zero-based block index."""
    return _div(block * period, share), _div((block + 1) * period + share - 1, share)


def _count_served_before(
    starts: DataFrame, shares: Column, members: Column, period: int
) -> DataFrame:
    """Count the blocks of each stream that are ``served`` before each ``start`` slot.

    No slot is idle, so the backlog at any time is blocks released minus slots elapsed. Only a
    source's latest block can be pending, and the number pending among blocks released up to it is
    bounded by the minimum backlog since its release. Within that capacity (``room``), the blocks
    with the latest deadlines remain pending.
    """

    def count_released(share: Column, time: Column) -> Column:
        return _div(time * share + period - 1, period)

    def compute_backlog(time: Column) -> Column:
        blocks = F.zip_with(
            shares, members, lambda share, count: count_released(share, time) * count
        )
        return F.aggregate(blocks, -time, lambda acc, x: acc + x)

    def allocate_pending(streams: Column, current: Column) -> Column:
        def is_at_or_after(other: Column) -> Column:
            return other["release"] >= current["release"]

        def subtract_pending(other: Column, pending: Column) -> Column:
            capacity = other["room"] - pending * is_at_or_after(other).cast("int")
            served = other["served"] - pending * (
                other["stream"] == current["stream"]
            ).cast("int")
            return other.withField("room", capacity).withField("served", served)

        pending = F.least(
            members[current["stream"]],
            F.array_min(F.filter(streams, is_at_or_after)["room"]),
        )
        return let(
            pending,
            lambda count: F.transform(
                streams, lambda other: subtract_pending(other, count)
            ),
        )

    start = F.col("start")
    share = F.col("share")
    blocks = F.col("blocks")
    release, deadline = _scheduling_window(blocks - 1, share, period)
    backlogs = F.transform(
        F.sequence(start, F.greatest(start - STRETCH, F.lit(0))), compute_backlog
    )
    min_backlog = F.array_min(
        F.slice("backlogs", 1, F.least(start - release, F.lit(STRETCH)))
    )
    latest_blocks = (
        starts.select("start", backlogs.alias("backlogs"))
        .select("*", F.posexplode(shares).alias("stream", "share"))
        .withColumn("blocks", count_released(share, start))
        .withColumns({"release": release, "deadline": deadline, "lowest": min_backlog})
        .withColumn("served", blocks * members[F.col("stream")])
    )
    capacity = F.min("lowest").over(
        Window.partitionBy("stream", "blocks").orderBy("start")
    )
    stream_state = F.struct("deadline", "stream", "release", "room", "served")
    final_states = F.aggregate("streams", F.col("streams"), allocate_pending)
    sorted_states = F.array_sort(
        final_states, lambda left, right: left["stream"] - right["stream"]
    )
    return (
        latest_blocks.withColumn("room", capacity)
        .repartition(get_shuffle_partitions(starts.sparkSession), "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list(stream_state), asc=False).alias("streams"))
        .select("start", sorted_states["served"].alias("served"))
    )


def build_period_schedule(
    spark: SparkSession, shares: Sequence[int], members: Sequence[int] | None = None
) -> DataFrame:
    """Build one earliest-deadline-first period, mapping each (``stream``, ``turn``) to a ``phase``.

    A stream is a single source, or ``members`` sources with the same share served round-robin.
    """
    members = members or [1] * len(shares)
    period = sum(share * count for share, count in zip(shares, members))
    shares_array = _array_literal(shares, "bigint")
    members_array = _array_literal(members, "bigint")

    def get_next_block(served: Column, stream: Column) -> Column:
        release, deadline = _scheduling_window(
            _div(served, members_array[stream]), shares_array[stream], period
        )
        return F.struct(
            deadline.alias("deadline"),
            stream.alias("stream"),
            served.alias("turn"),
            release.alias("release"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def update_state(block: Column) -> Column:
            stream = block["stream"]
            served = F.transform(
                state["served"], lambda n, i: n + (i == stream).cast("int")
            )
            order = F.array_append(
                state["order"], stream.cast("bigint") * period + block["turn"]
            )
            return F.struct(served.alias("served"), order.alias("order"))

        candidates = F.transform(state["served"], get_next_block)
        return let(
            F.array_min(F.filter(candidates, lambda block: block["release"] <= slot)),
            update_state,
        )

    start = F.col("start")
    starts = spark.range(0, period, STRETCH).toDF("start")
    initial_state = F.struct("served", _array_literal([], "bigint").alias("order"))
    chunk = F.sequence(start, F.least(start + STRETCH, F.lit(period)) - 1)
    slots = _count_served_before(starts, shares_array, members_array, period).select(
        "start",
        F.posexplode(F.aggregate(chunk, initial_state, schedule_slot)["order"]).alias(
            "step", "code"
        ),
    )
    return slots.selectExpr(
        f"code div {period} AS stream",
        f"code % {period} AS turn",
        "start + step AS phase",
    )


def _stream_names(weights: Weights) -> list[str | None]:
    if len(weights) > MAX_PERIOD or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"give at most {MAX_PERIOD} weights, each finite and not negative"
        )
    return [None, *sorted(name for name in weights if name is not None)]


def _with_range_id(df: DataFrame) -> DataFrame:
    bits = get_shuffle_partitions(df.sparkSession).bit_length()
    return df.withColumn("range", F.shiftright("draw", 62 - bits))


def _compute_range_offsets(df: DataFrame) -> DataFrame:
    """Return each hash range's offset in its pool (``before``) and the pool's size (``whole``)."""
    ranges = (
        _with_range_id(df).groupBy("pool", "range").agg(F.sum("size").alias("held"))
    )
    pool_window = Window.partitionBy("pool")
    offset = F.sum("held").over(pool_window.orderBy("range")) - F.col("held")
    pool_size = F.sum("held").over(pool_window)
    return materialize(
        ranges.select("pool", "range", offset.alias("before"), pool_size.alias("whole"))
    )


def _with_shuffle_offsets(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each row's ``offset`` in the random order of its ``pool``, and the columns of its range.

    Offsets are cumulative sums across ranges and then within each range, so sorting even the
    largest pool is distributed across all tasks.
    """
    range_window = Window.partitionBy("pool", "range").orderBy("draw", "key", "size")
    cumulative_size = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = _with_range_id(df).join(broadcast_if_small(ranges), ["pool", "range"])
    return joined.withColumn(
        "offset", F.col("before") + cumulative_size - F.col("size")
    )


class _MixturePlan(NamedTuple):
    """Shuffled ``rows`` with their pool's ``share``, ``stream`` and ``member`` index.

    Also holds each stream's share and member count, and the predicate that selects mixture rows.
    """

    rows: DataFrame
    shares: list[int]
    members: list[int]
    selected: Column


def _plan_weights(
    df: DataFrame, weights: Weights, block_size: int, epochs: int
) -> _MixturePlan:
    """Plan one stream per weighted source, ending when the first source is exhausted."""
    spark = df.sparkSession
    names = _stream_names(weights)
    pool_lookup = spark.range(1).select(
        F.posexplode(_array_literal(names, "string")).alias("pool", "source")
    )
    df = df.join(F.broadcast(pool_lookup), "source", "left").fillna(0, "pool")
    ranges = _compute_range_offsets(df)
    sizes = dict(ranges.filter("before = 0").select("pool", "whole").collect())

    pools = [pool for pool in sorted(sizes) if weights.get(names[pool], 0) > 0]
    shares = to_integer_shares([weights[names[pool]] for pool in pools])
    period = sum(shares)
    block_counts = [
        math.ceil(Fraction(epochs * sizes[pool], block_size)) for pool in pools
    ]
    end_slot = min(
        (count * period // share for count, share in zip(block_counts, shares)),
        default=0,
    )
    stream_rows = [
        {"pool": pool, "stream": stream, "share": shares[stream], "member": 0}
        for stream, pool in enumerate(pools)
    ]
    schema = "struct<pool: int, stream: int, share: bigint, member: bigint>"
    streams = spark.range(1).select(F.inline(_array_literal(stream_rows, schema)))
    shuffled = _with_shuffle_offsets(df, ranges).join(
        F.broadcast(streams), "pool", "left"
    )
    return _MixturePlan(shuffled, shares, [1] * len(shares), F.col("slot") < end_slot)


def _plan_quotas(
    df: DataFrame, quotas: DataFrame, block_size: int, epochs: int, seed: int
) -> _MixturePlan:
    """Plan a single period in which each source's share is the number of blocks in its quota.

    Sources with equal shares form one stream, so n blocks yield fewer than sqrt(2 n) streams.
    """
    # The prefix prevents the null source from colliding with any named source.
    pool = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    df = df.withColumn("pool", pool)
    ranges = _compute_range_offsets(df)
    quota = F.least(F.col("quota").cast("bigint"), F.col("whole") * epochs)
    sources = materialize(
        ranges.filter("before = 0")
        .join(quotas.filter("quota > 0").select(pool.alias("pool"), "quota"), "pool")
        .select(
            F.col("pool").alias("key"),
            quota.alias("quota"),
            _div(quota + block_size - 1, block_size).alias("share"),
        )
    )
    streams = sorted(sources.groupBy("share").count().collect(), reverse=True)
    shares = [share for share, _ in streams]
    members = [count for _, count in streams]
    indexed_shares = F.posexplode(_array_literal(shares, "bigint")).alias(
        "stream", "share"
    )
    stream_members = sources.withColumns(
        {
            "pool": F.col("share"),
            "draw": F.xxhash64("key", F.lit(seed)),
            "size": F.lit(1),
        }
    )
    assignments = (
        _with_shuffle_offsets(stream_members, _compute_range_offsets(stream_members))
        .join(F.broadcast(df.sparkSession.range(1).select(indexed_shares)), "share")
        .selectExpr("key AS pool", "quota", "share", "stream", "offset AS member")
    )
    shuffled = _with_shuffle_offsets(
        df, materialize(ranges.join(assignments, "pool", "left"))
    )
    return _MixturePlan(shuffled, shares, members, F.col("offset") < F.col("quota"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 4,
    size_column: str | None = None,
    epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``SCHEDULE_COLUMNS``. The mixture is the ``selected`` rows ordered by ``position``.

    ``weights`` are relative, and the key None covers all unlisted sources and the null source as
    one pool. A block holds ``block_size`` documents, or that many units of ``size_column``, such as
    tokens; a document belongs to the block it starts in. The mixture ends when the first source
    would be exhausted after ``epochs`` passes. Every document has a row for epoch 0, selected or
    not, and one for each later epoch in which it is selected.

    ``weights`` may instead be a DataFrame of any size with one ``quota`` per ``source``, such as
    the output of :func:`tempered_weights`. Each source then contributes exactly its quota, capped
    at ``epochs`` passes, and is weighted by the resulting block count; a partial last block leaves
    gaps in ``position``. Deadline ties then go to the higher weight, then follow a seeded order.

    Sources without a weight are not selected and have no slot; weights without documents are
    ignored. Null and non-positive sizes count as 1, and document text is not inspected. Rows with
    duplicate or null ids are all kept, adjacent within their source. With relative weights,
    deadline ties are broken by source name. Other columns pass through unless ``SCHEDULE_COLUMNS``
    replaces them. Empty input gives an empty result.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    size = (
        F.greatest(column(size_column).cast("bigint"), F.lit(1))
        if size_column
        else F.lit(1)
    )
    keyed_docs = docs.drop(*SCHEDULE_COLUMNS).select(
        F.struct("*").alias("row"),
        column(source_column).cast("string").alias("source"),
        column(id_column).alias("key"),
        F.xxhash64(column(id_column), F.lit(seed)).alias("draw"),
        size.alias("size"),
    )
    if isinstance(weights, DataFrame):
        plan = _plan_quotas(keyed_docs, weights, block_size, epochs, seed)
    else:
        plan = _plan_weights(keyed_docs, weights, block_size, epochs)
    period = sum(share * count for share, count in zip(plan.shares, plan.members))
    phases = materialize(
        build_period_schedule(docs.sparkSession, plan.shares, plan.members)
    )

    block, share = F.col("block"), F.col("share")
    release, deadline = _scheduling_window(block, share, period)
    turn = block % share * _array_literal(plan.members, "bigint")[
        F.col("stream")
    ] + F.col("member")
    return (
        plan.rows.withColumn(
            "weight", F.coalesce(F.try_divide(share, F.lit(period)), F.lit(0.0))
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("offset", F.col("epoch") * F.col("whole") + F.col("offset"))
        .withColumn(
            "block", F.when(share.isNotNull(), F.expr(f"offset div {block_size}"))
        )
        .withColumns({"turn": turn, "release": release, "deadline": deadline})
        .join(broadcast_if_small(phases), ["stream", "turn"], "left")
        .withColumn("slot", F.expr(f"block div share * {period} + phase"))
        .withColumn(
            "position", F.col("slot") * block_size + F.col("offset") % block_size
        )
        .withColumn("selected", F.coalesce(plan.selected, F.lit(False)))
        .filter(F.col("selected") | (F.col("epoch") == 0))
        .select("row.*", *SCHEDULE_COLUMNS)
    )
