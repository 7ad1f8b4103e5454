"""Helpers that bound per-task memory regardless of input size.

Spark sizes tasks by compressed bytes, but sorts and aggregations hold rows uncompressed. A trip
then takes over ten times its on-disk size, so a default-sized task can need gigabytes of memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from farelake.runtime.session import shared_settings, get_shuffle_partitions

SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZE_SETTINGS = {
    SCAN_BYTES_SETTING: 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
ROW_GROUP_BYTES = 16 << 20
MAX_OPEN_FILES = 32

_PARTITIONS_LOCK = Lock()


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes, for jobs that hold nearly every input row in memory.

    Smaller configured sizes are kept. Shuffles remain limited to the session's partition count.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in TASK_SIZE_SETTINGS.items()
    }
    return shared_settings(spark, sizes)


@contextmanager
def small_tasks_for(rows: DataFrame) -> Iterator[None]:
    """Apply :func:`limit_task_size` with one shuffle partition per full scan task of ``rows``.

    A post-shuffle task then holds about as many rows as one scan task, regardless of input size.
    The partition count only increases, so concurrent callers get the largest that any needs, and
    AQE coalesces the excess. A session with coalescing disabled keeps its own partition count.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(
        _estimate_input_bytes(rows) / TASK_SIZE_SETTINGS[SCAN_BYTES_SETTING]
    )

    def get_target_partitions() -> str:
        current = spark.conf.get(
            INITIAL_PARTITIONS_SETTING, None
        ) or get_shuffle_partitions(spark)
        return str(max(int(current), min_partitions))

    with limit_task_size(spark), shared_settings(
        spark, {INITIAL_PARTITIONS_SETTING: get_target_partitions()}
    ):
        with _PARTITIONS_LOCK:
            spark.conf.set(INITIAL_PARTITIONS_SETTING, get_target_partitions())
        yield


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the tables that ``rows`` reads, skipping those of unknown size.

    Spark's estimate for the DataFrame is unusable because it multiplies the sizes of join inputs.
    """
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    sizes = (int(str(relation.stats().sizeInBytes())) for relation in relations)
    return sum(size for size in sizes if size < default_size)


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily use at least two shuffle partitions per full scan task of ``rows``.

    Unlike :func:`small_tasks_for`, this accounts for streaming micro-batches and partition
    pruning. AQE coalesces the excess partitions.
    """
    spark = rows.sparkSession
    scan_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def estimate_scan_tasks(node) -> float:
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            return node.selectedPartitions().totalFileSize() / scan_bytes
        return node.execute().getNumPartitions()

    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    min_partitions = math.ceil(
        2 * sum(estimate_scan_tasks(leaves.apply(i)) for i in range(leaves.size()))
    )
    current = spark.conf.get(
        INITIAL_PARTITIONS_SETTING, None
    ) or get_shuffle_partitions(spark)
    return shared_settings(
        spark, {INITIAL_PARTITIONS_SETTING: str(max(int(current), min_partitions))}
    )


def split_skewed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make joins split skewed partitions that exceed twice the median size.

    Spark's default thresholds, five times the median and 256 MB, allow partitions that do not fit
    in task memory once uncompressed.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_size,
    }
    return shared_settings(spark, settings)


def write_partitioned(rows: DataFrame, by: str, path: str) -> None:
    """Write ``rows`` to a new Parquet dataset partitioned on column ``by``, without a shuffle.

    By default Spark sorts each task's rows by partition first. This keeps one writer open per
    partition instead, and a task only sorts the rest of its capped input if it reaches
    ``MAX_OPEN_FILES``. Small row groups bound each writer's buffer and keep the files splittable.
    """
    spark = rows.sparkSession
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    with limit_task_size(spark), shared_settings(spark, writer_settings):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            by
        ).parquet(path)
