"""The stage table: the stored summary, partitioned by batch and registered in the catalog."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farelake.functions.batches import BATCH_COLUMNS, BATCH_SCHEMA, Batch
from farelake.functions.names import quote_identifier, quote_literal
from farelake.layouts import to_schema_ddl
from farelake.operators.frames import all_of
from farelake.operators.summary import SUMMARY_COLUMNS
from farelake.runtime import files
from farelake.runtime.session import run_concurrently
from farelake.runtime.workspace import checkpoint
from farelake.sources.batch_folders import (
    batch_folder,
    collect_batches,
    group_by_vehicle_type,
    list_batches,
    vehicle_type_folder,
)
from farelake.sources.lake import Lake

# Runs on different batches share one table, and check-then-create is not atomic.
_CATALOG_LOCK = threading.Lock()


def _partition_spec(batch: Batch) -> str:
    # Catalogs reject empty partition values, so use Hive's placeholder for null.
    values = (quote_literal(value or "__HIVE_DEFAULT_PARTITION__") for value in batch)
    return (
        f"PARTITION ({', '.join(f'{n} = {v}' for n, v in zip(BATCH_COLUMNS, values))})"
    )


def _column_definitions(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


@dataclass(frozen=True)
class StageTable:
    """An external Parquet table partitioned as ``TYPE/year=YYYY/month=MM``.

    Each folder is registered as a partition with its own location. The batch columns come from
    the catalog, and filters on them benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    name: str

    @classmethod
    def of(cls, spark: SparkSession, lake: Lake) -> StageTable:
        """Return the stage table of a lake."""
        return cls(spark, lake.stage, lake.table)

    def read(self) -> DataFrame:
        """Read the table from the catalog, with the batch columns first."""
        self.ensure_registered()
        df = self.spark.table(self.name)
        data_columns = [
            quote_identifier(name) for name in df.columns if name not in BATCH_COLUMNS
        ]
        return df.select(*BATCH_COLUMNS, *data_columns).fillna(
            "", subset=["vehicle_type"]
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read one batch. Other partitions are not listed, so they can be written concurrently."""
        self.ensure_registered()
        predicates = (
            F.col(name).eqNullSafe(value or None)
            for name, value in zip(BATCH_COLUMNS, batch)
        )
        return self.spark.table(self.name).filter(all_of(predicates))

    def inventory(self, column: str, count_alias: str) -> DataFrame:
        """Return ``stage_rows``, ``total_trips`` and the non-null count of ``column`` per batch.

        The count, named ``count_alias``, shows which batches predate the column and need a
        backfill.
        """
        df = self.read()
        return df.groupBy(BATCH_COLUMNS).agg(
            F.count("*").alias("stage_rows"),
            F.sum("total_trips").alias("total_trips"),
            F.count(column if column in df.columns else F.lit(None)).alias(count_alias),
        )

    def write(self, summary_df: DataFrame) -> list[Batch]:
        """Overwrite the partitions present in ``summary_df`` and return their batches."""
        summary_df = checkpoint(summary_df.repartition(*BATCH_COLUMNS))
        batches = collect_batches(summary_df)

        def write_type(vehicle_type: str) -> None:
            df = summary_df.filter(F.col("vehicle_type") == vehicle_type).drop(
                "vehicle_type"
            )
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("year", "month").parquet(
                vehicle_type_folder(self.path, vehicle_type)
            )

        run_concurrently(
            self.spark,
            (
                partial(write_type, vehicle_type)
                for vehicle_type in group_by_vehicle_type(batches)
            ),
        )
        return batches

    def replace(
        self, summary_df: DataFrame, batches: Iterable[Batch] = ()
    ) -> list[Batch]:
        """Write and register ``summary_df``, and clear any ``batches`` for which it has no rows.

        Dynamic partition overwrite alone would leave stale rows in a month that is now empty.
        All other batches are untouched. Returns the batches that were written.
        """
        written_batches = self.write(summary_df)
        stale_batches = [
            batch
            for batch in set(batches).difference(written_batches)
            if files.exists(self.spark, batch_folder(self.path, batch))
        ]
        self._declare(
            summary_df.drop(*BATCH_COLUMNS).schema.fields,
            [*written_batches, *stale_batches],
        )
        for batch in stale_batches:
            self._clear(batch)
        return written_batches

    def register(self) -> list[Batch]:
        """Register externally written partitions and columns, and return all batches found.

        No files are rewritten: columns missing from older files read as null.
        """
        batches = list_batches(self.spark, self.path)
        if batches:
            folders = [
                files.escape_glob(batch_folder(self.path, batch)) for batch in batches
            ]
            schema = self.spark.read.parquet(*folders, mergeSchema=True).schema
        else:
            schema = StructType.fromDDL(to_schema_ddl(SUMMARY_COLUMNS))
        self._declare(schema.fields, batches)
        return batches

    def ensure_registered(self) -> None:
        """Register the table if it is missing, for example from a new in-memory catalog."""
        if not self.spark.catalog.tableExists(self.name):
            self.register()

    def _declare(self, fields: list[StructField], batches: list[Batch]) -> None:
        """Add columns and partitions to the catalog. A new table gets all stored partitions."""
        root = files.qualify_path(self.spark, self.path)
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(self.name):
                self._require_location(root)
                existing_columns = {
                    name.lower() for name in self.spark.table(self.name).columns
                }
                if new_fields := [
                    field
                    for field in fields
                    if field.name.lower() not in existing_columns
                ]:
                    self.spark.sql(
                        f"ALTER TABLE {self.name} ADD COLUMNS ({_column_definitions(new_fields)})"
                    )
            else:
                files.make_folder(self.spark, root)
                batches = list_batches(self.spark, self.path)
                self.spark.sql(
                    f"CREATE TABLE {self.name} ({_column_definitions(fields)}) USING parquet "
                    f"PARTITIONED BY ({BATCH_SCHEMA}) LOCATION {quote_literal(root)}"
                )
            if batches:
                partition_clauses = " ".join(
                    f"{_partition_spec(batch)} LOCATION {quote_literal(batch_folder(root, batch))}"
                    for batch in batches
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
                )
            self.spark.catalog.refreshTable(self.name)

    def _require_location(self, root: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = {row.col_name: row.data_type for row in details}.get("Location")
        if location is None or files.qualify_path(self.spark, location) != root:
            raise ValueError(f"table {self.name} lies at {location}, not at {root}")

    def _clear(self, batch: Batch) -> None:
        """Truncate one partition, then drop it from the catalog."""
        num_data_columns = len(self.spark.table(self.name).columns) - len(BATCH_COLUMNS)
        empty_query = f"SELECT {', '.join(['NULL'] * num_data_columns)} WHERE false"
        with _CATALOG_LOCK:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} {_partition_spec(batch)} {empty_query}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {_partition_spec(batch)}"
            )
