"""Match refunds to their original charges, regardless of arrival order.

A refund can arrive arbitrarily late, so charges must be retained indefinitely. They are stored in a
Parquet table rather than the state store: the table is much smaller, needs no reloading after a
restart, and is pruned to the pickup days in each micro-batch. Most charges are never refunded, so a
large micro-batch writes those directly and only looks up the keys that have a refund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import day_label
from farelake.functions.exact import to_cents
from farelake.layouts import METERED, PICKUP, TRIP_KEY, TRIP_KEY_SCHEMA
from farelake.operators.frames import all_not_null, estimate_size_bytes
from farelake.runtime.workspace import materialize_partitioned
from farelake.streaming.runner import StreamJob, TripFeed

REFUND_FEED = TripFeed(METERED, [*TRIP_KEY, "total_amount"])

_MATCH_KEY = ["table_name", *TRIP_KEY, "amount_cents"]
_COUNT_COLUMNS = ["refunds", "charges"]
_SCHEMA = (
    f"table_name string, {TRIP_KEY_SCHEMA}, amount_cents bigint, refunds bigint, charges bigint, "
    "increment bigint"
)


def _count_payments(batch_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Count a micro-batch's refunds and charges per key, flagging candidates with ``may_match``.

    A key is a candidate if it has a refund in ``batch_df`` or in the stored ``matches``. If the
    micro-batch is smaller than ``matches``, looking up all its keys is cheaper than filtering them
    first, so every key is flagged.
    """
    amount = F.col("total_amount")
    if estimate_size_bytes(matches.select(_MATCH_KEY)) <= estimate_size_bytes(
        batch_df.select(_MATCH_KEY)
    ):
        refunded_keys = matches.select(_MATCH_KEY).withColumn("may_match", F.lit(True))
        flagged = batch_df.withColumn("may_match", amount < 0)
        flagged = flagged.unionByName(refunded_keys, allowMissingColumns=True)
    else:
        flagged = batch_df.withColumn("may_match", F.lit(True))
    return (
        flagged.groupBy(_MATCH_KEY)
        .agg(
            F.count_if(amount < 0).alias("refunds"),
            F.count_if(amount > 0).alias("charges"),
            F.max("may_match").alias("may_match"),
        )
        .filter(F.col("refunds") + F.col("charges") > 0)
    )


def update_refund_matches(job: StreamJob) -> DataFrame:
    """Update ``refunds``, ``charges`` and unmatched ``open_refunds`` per refunded trip and amount.

    Payments are counted rather than joined, so duplicates on both sides cannot cause fan-out. Each
    micro-batch writes its own counts and a new version of only the matches it changes. Counts never
    decrease, so the maximum is the latest value. Both writes overwrite the micro-batch's own
    partitions, which makes retries idempotent.
    """
    payments = job.table(
        "payments", f"{_SCHEMA}, pickup_day string", ["pickup_day", "increment"]
    )
    matches = job.table("matches", _SCHEMA, ["increment"])
    amount = F.col("total_amount")

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_prior_batch = F.col("increment") < batch_id
        partition_cols = {
            "pickup_day": day_label(F.col(PICKUP)),
            "increment": F.lit(batch_id),
        }
        counts = _count_payments(batch_df, matches.read().filter(is_prior_batch))
        new_counts = materialize_partitioned(
            counts.withColumns(partition_cols), "may_match"
        )
        candidates = new_counts.filter("may_match").drop("may_match")
        prior_counts = payments.resembling(
            candidates, [*_MATCH_KEY, "pickup_day"]
        ).filter(is_prior_batch)
        updated_matches = (
            candidates.unionByName(prior_counts)
            .groupBy(_MATCH_KEY)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .filter(F.col("refunds") > 0)
        )
        matches.replace_partitions(
            updated_matches.withColumn("increment", F.lit(batch_id))
        )
        payments.replace_partitions(new_counts)

    stream = job.read_trips(REFUND_FEED).withColumn(
        "amount_cents", F.abs(to_cents(amount))
    )
    job.run(
        stream.filter(all_not_null(TRIP_KEY) & (F.col("amount_cents") > 0)),
        process_micro_batch,
    )
    return (
        matches.read()
        .groupBy(_MATCH_KEY)
        .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "open_refunds", F.greatest(F.col("refunds") - F.col("charges"), F.lit(0))
        )
    )
