"""Restate the stored summary using a new version of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.functions.batches import BATCH_COLUMNS
from farelake.operators.summary import summarise, summary_changes
from farelake.operators.trips import enrich
from farelake.runtime.workspace import checkpoint
from farelake.sources.stage import StageTable


def restate(stage: StageTable, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Recompute the batches in ``trips`` using ``zones``, overwrite them, and return the diff.

    The diff is checkpointed first because the write replaces the files it is computed from.
    """
    new_summary = checkpoint(summarise(enrich(trips, zones)))
    old_summary = stage.read().join(new_summary, BATCH_COLUMNS, "left_semi")
    changes = checkpoint(summary_changes(old_summary, new_summary))
    stage.replace(new_summary)
    return changes
