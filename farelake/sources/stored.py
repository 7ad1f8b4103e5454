"""Plain Parquet tables with support for idempotent updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.frames import create_empty_df
from farelake.operators.joins import broadcast_if_small, fits_broadcast, join_null_safe
from farelake.runtime import files
from farelake.runtime.session import collect_bounded
from farelake.runtime.task_memory import scale_shuffle_partitions
from farelake.runtime.workspace import checkpoint, materialize


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with an explicit schema. Concurrent writers are not supported.

    Updates read and rewrite only the affected partitions. Partition values must not be null.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def is_new(self) -> bool:
        """Return True if the table path does not exist yet."""
        return not files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self.is_new():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path).select(self.columns)
        # Partition directory names do not distinguish empty strings from nulls.
        return (
            df.fillna("", subset=list(self.partition_by)) if self.partition_by else df
        )

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match ``df``, pruning on the partition columns it contains."""
        partition_cols = [name for name in self.partition_by if name in df.columns]
        if not partition_cols or self.is_new():
            return self.read()
        partition = F.concat_ws("/", *partition_cols)
        affected = collect_bounded(
            df.select(partition).distinct(), "partitions in one update"
        )
        return self.read().filter(partition.isin([value for (value,) in affected]))

    def resembling(
        self, df: DataFrame, key_cols: Sequence[str], shuffle: bool = True
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key_cols``, plus rare hash collisions.

        Only the partitions matching ``df`` are scanned. They are semi-joined with its key hashes,
        which are broadcast if small enough. This keeps unrelated history out of later shuffles.

        Hashes too large to broadcast fall back to a shuffle join. Set ``shuffle=False`` to get the
        unfiltered partitions instead, if the caller can do the matching in a single shuffle.
        """
        if self.is_new():
            return self.read()
        key_hash = F.xxhash64(*key_cols)
        partition_cols = [c for c in self.partition_by if c in key_cols]
        if not shuffle and not fits_broadcast(df.select(key_hash)):
            return self.partitions_of(df.select(*partition_cols))
        hashes = materialize(
            df.select(*partition_cols, key_hash.alias("_hash")).distinct()
        )
        lookup = broadcast_if_small(hashes.select("_hash"))
        return self.partitions_of(hashes).join(
            lookup, key_hash == F.col("_hash"), "left_semi"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._writer(self._balanced(df)).mode("append").parquet(self.path)

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not in the table. ``key_cols`` must determine the partition."""
        existing_keys = self.partitions_of(df).select(*key_cols)
        self.append(join_null_safe(df, existing_keys, key_cols, "left_anti"))

    def append_distinct(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the table.

        Incoming and existing rows share one aggregation, which removes duplicates map-side. For a
        large ``df``, it includes every row of the affected partitions, so the number of shuffle
        partitions is scaled to the combined size.
        """
        incoming = df.select(*self.columns, F.lit(False).alias("_stored"))
        existing = self.resembling(df, self.columns, shuffle=False)
        combined = incoming.unionByName(existing.withColumn("_stored", F.lit(True)))
        deduplicated = combined.groupBy(self.columns).agg(
            F.max("_stored").alias("_stored")
        )
        with scale_shuffle_partitions(combined):
            self.append(deduplicated.filter(~F.col("_stored")))

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``rebalance=False`` to avoid a shuffle when writing many rows to few partitions.
        """
        self._overwrite(self._balanced(df) if rebalance else df.select(self.columns))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | str,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        Partition overwrites are not atomic, so the result is first written to a staging directory.
        If publishing is interrupted, the next merge completes it. Retrying the latest ``version``,
        as a restarted stream does, is idempotent.
        """
        # Evaluate even on a retry: a stateful stream only commits state once its output is computed.
        changes = checkpoint(changes)
        self._publish_pending()
        marker = f"{self._pending}/_{files.encode_folder_name(str(version))}"
        if not files.exists(self.spark, f"{marker}.published"):
            merged = self._balanced(merge_fn(self.partitions_of(changes), changes))
            merged.write.mode("overwrite").parquet(self._pending)
            files.touch(self.spark, f"{marker}.ready")
            self._publish_pending()

    def upsert(
        self, changes: DataFrame, key_cols: Sequence[str], version: int | str
    ) -> None:
        """Upsert ``changes`` via :meth:`merge`, replacing rows that match on ``key_cols``."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = join_null_safe(
                existing, updates.select(*key_cols), key_cols, "left_anti"
            )
            return unchanged.unionByName(updates)

        self.merge(changes, apply_updates, version)

    @property
    def _pending(self) -> str:
        return f"{self.path.rstrip('/')}.pending"

    def _publish_pending(self) -> None:
        for marker in files.glob(self.spark, self._pending, "_*.ready"):
            self._overwrite(self.spark.read.schema(self.schema).parquet(self._pending))
            files.move(self.spark, marker, f"{marker.removesuffix('.ready')}.published")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files and split skewed partitions across tasks."""
        return df.select(self.columns).hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
