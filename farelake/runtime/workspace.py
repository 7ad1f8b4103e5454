"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything a job parks there survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farelake.runtime import files
from farelake.runtime.task_memory import write_partitioned

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder for one job run. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/farelake-{label}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new Parquet folder and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so Spark can
    decide whether to broadcast it in a join.
    """
    return write_and_read(
        frame, f"{create_workspace(frame.sparkSession, 'parked')}/rows"
    )


def materialize_partitioned(frame: DataFrame, by: str) -> DataFrame:
    """Like :func:`materialize`, but partition on column ``by`` to allow partition pruning."""
    path = f"{create_workspace(frame.sparkSession, 'parked')}/rows"
    write_partitioned(frame, by, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
