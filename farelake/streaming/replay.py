"""Backfill a streaming job by replaying historical tables through it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.runtime import files
from farelake.runtime.session import run_concurrently
from farelake.runtime.task_memory import write_partitioned
from farelake.runtime.workspace import create_workspace
from farelake.streaming.runner import StreamJob

DEFAULT_INCREMENTS = 3


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    update_fn: Callable[[StreamJob], DataFrame],
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Feed ``tables`` into a new input directory in increments and return the job's final result.

    Rows are hash-partitioned into increments, so they are not ordered by event time or source file.
    The job runs once per increment and stops in between, as a scheduled job would.
    """
    root = create_workspace(spark, "stream")

    def stage_increments(name: str) -> None:
        df = tables[name].withColumn(
            "increment", F.pmod(F.hash("*"), F.lit(increments))
        )
        write_partitioned(df, "increment", f"{root}/waiting/{name}")
        files.make_folder(spark, f"{root}/inbox/{name}")

    run_concurrently(spark, (partial(stage_increments, name) for name in tables))
    job = StreamJob(spark, f"{root}/inbox", f"{root}/job")
    for increment in range(increments):
        for name in tables:
            staged_path = f"{root}/waiting/{name}/increment={increment}"
            if files.exists(spark, staged_path):
                files.move(
                    spark, staged_path, f"{job.inbox}/{name}/increment-{increment}"
                )
        result = update_fn(job)
    return result
