"""Trip totals by pickup month, including late-arriving trips that the period filter drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import batch_month_label
from farelake.functions.clock import month_label
from farelake.functions.exact import exact_sum
from farelake.layouts import PICKUP, ROUTE
from farelake.operators.frames import all_not_null
from farelake.operators.zones import BOROUGH_PAIR, with_boroughs
from farelake.runtime.session import collect_bounded
from farelake.sources.stored import StoredTable

KEY = ["vehicle_type", "pickup_month", *BOROUGH_PAIR]
_SCHEMA = (
    "vehicle_type string, pickup_month string, puborough string, doborough string, "
    "trips bigint, late_trips bigint, total_trip_distance double, deliveries array<string>"
)
_TOTALS = {"trips": F.sum, "late_trips": F.sum, "total_trip_distance": exact_sum}


def compute_delivery_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by ``delivery`` (batch month), vehicle type, pickup month and borough pair.

    Every trip with a pickup time and both location IDs is counted, regardless of its dates. A trip
    is late if its batch month is after its pickup month.
    """
    pickup_month = F.trunc(F.to_date(PICKUP), "month").alias("began")
    delivery_yyyymm = F.col("year").cast("int") * 100 + F.col("month").cast("int")
    is_late = delivery_yyyymm > F.year("began") * 100 + F.month("began")
    return (
        with_boroughs(trips.filter(all_not_null([PICKUP, *ROUTE])), zones)
        .groupBy("vehicle_type", "year", "month", pickup_month, *BOROUGH_PAIR)
        .agg(
            F.count("*").alias("trips"),
            exact_sum(F.col("trip_distance")).alias("total_trip_distance"),
        )
        .withColumns(
            {
                "delivery": batch_month_label(),
                "pickup_month": month_label(F.col("began")),
                "late_trips": F.when(is_late, F.col("trips")).otherwise(0),
            }
        )
        .select("delivery", *KEY, *_TOTALS)
    )


class PickupMonthTotals:
    """Table of trip totals, partitioned by pickup month.

    Each row tracks the deliveries already merged into it, so merges are idempotent and can run in
    any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, _SCHEMA, ["pickup_month"])

    def read(self) -> DataFrame:
        """Return one row per vehicle type, pickup month and borough pair."""
        return self._table.read().drop("deliveries")

    def merge_all(self, totals: DataFrame) -> list[str]:
        """Merge each delivery from :func:`compute_delivery_totals` in order; return their names.

        ``totals`` is read once per delivery, so pass a materialised or checkpointed DataFrame.
        """
        delivery_rows = collect_bounded(
            totals.select("delivery").distinct(), "deliveries"
        )
        deliveries = sorted(delivery for (delivery,) in delivery_rows)
        for delivery in deliveries:
            self.merge(totals, delivery)
        return deliveries

    def merge(self, totals: DataFrame, delivery: str) -> None:
        """Merge one delivery, rewriting only the affected pickup month partitions."""

        def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            is_existing = F.col("deliveries").isNotNull()
            merged_deliveries = F.coalesce(F.max("deliveries"), F.array())
            is_replay = F.array_contains(merged_deliveries, delivery)
            sums = (
                F.when(is_replay, F.max(F.when(is_existing, F.col(name))))
                .otherwise(agg_func(F.col(name)))
                .alias(name)
                for name, agg_func in _TOTALS.items()
            )
            return (
                existing.unionByName(incoming, allowMissingColumns=True)
                .groupBy(KEY)
                .agg(
                    *sums,
                    F.array_union(merged_deliveries, F.lit([delivery])).alias(
                        "deliveries"
                    ),
                )
            )

        self._table.merge(
            totals.filter(F.col("delivery") == delivery), merge_totals, delivery
        )
