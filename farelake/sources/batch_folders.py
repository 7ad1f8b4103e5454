"""The ``TYPE/year=YYYY/month=MM`` partition layout shared by the raw and stage layers.

The vehicle type folder has no ``key=`` prefix, so Spark's partition discovery works within a type
but not across types. Readers and writers therefore process each type separately.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.batches import BATCH_COLUMNS, Batch
from farelake.runtime import files
from farelake.runtime.session import collect_bounded

_YEAR_FOLDER = re.compile("[^/]+/year=[0-9]{4}")
_BATCH_FOLDER = re.compile("([^/]+)/year=([0-9]{4})/month=([0-9]{2})")


def vehicle_type_folder(root: str, vehicle_type: str) -> str:
    """Return the folder that contains all partitions of a vehicle type."""
    return f"{root}/{files.encode_folder_name(vehicle_type)}"


def batch_folder(root: str, batch: Batch) -> str:
    """Return the partition folder of a batch."""
    return f"{vehicle_type_folder(root, batch.vehicle_type)}/year={batch.year}/month={batch.month}"


def folder_batch(relative_path: str) -> Batch | None:
    """Parse a folder path into a batch, or return ``None`` if it does not match the layout."""
    match = _BATCH_FOLDER.fullmatch(relative_path)
    return match and Batch(files.decode_folder_name(match[1]), match[2], match[3])


def list_batches(spark: SparkSession, root: str) -> list[Batch]:
    """Return the sorted batches that have a folder under ``root``."""
    folders = files.list_matching(spark, root, "*/year=*/month=*")
    return sorted(filter(None, map(folder_batch, folders)))


def with_batch_and_entry(files_df: DataFrame, root: str) -> DataFrame:
    """Add the batch columns and ``entry``, parsed from each file's ``path``.

    ``entry`` is the name of the file or subfolder directly under the batch folder.
    """
    prefix = F.lit(f"{files.qualify_path(files_df.sparkSession, root)}/")
    parts = F.split(F.substr("path", F.length(prefix) + 1), "/")
    return files_df.withColumns(
        {
            "vehicle_type": F.when(
                parts[0] == files.encode_folder_name(""), ""
            ).otherwise(files.decode_uri(parts[0])),
            "year": F.substring_index(parts[1], "=", -1),
            "month": F.substring_index(parts[2], "=", -1),
            "entry": parts[3],
        }
    )


def list_paths_outside_batches(spark: SparkSession, root: str) -> list[str]:
    """Return paths under ``root`` that do not match the layout, without scanning batch folders."""
    return [
        f"{root}/{path}"
        for pattern in ("*.parquet", "*/*", "*/year=[0-9][0-9][0-9][0-9]/*")
        for path in files.list_matching(spark, root, pattern)
        if not _YEAR_FOLDER.fullmatch(path) and not _BATCH_FOLDER.fullmatch(path)
    ]


def collect_batches(df: DataFrame) -> list[Batch]:
    """Collect the distinct batches in a DataFrame as a sorted list."""
    batch_rows = collect_bounded(df.select(BATCH_COLUMNS).distinct(), "batches")
    return sorted(map(Batch.of, batch_rows))


def group_by_vehicle_type(batches: Iterable[Batch]) -> dict[str, list[Batch]]:
    """Deduplicate batches and group them by vehicle type."""
    groups: dict[str, list[Batch]] = {}
    for batch in sorted(set(batches)):
        groups.setdefault(batch.vehicle_type, []).append(batch)
    return groups
