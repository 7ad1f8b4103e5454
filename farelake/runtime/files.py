"""File utilities for any Hadoop-compatible file system, selected by the path's URI scheme."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EMPTY_NAME = "%"


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, as it appears in file system listings."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the full paths under ``root`` that match a glob, including hidden ones."""
    file_system, hadoop_path = _open(spark, f"{escape_glob(root)}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_matching(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``root`` that match a glob, relative to ``root``.

    Like Spark's readers, this skips names that start with a dot or an underscore.
    """
    depth = pattern.count("/") + 1
    relative_parts = (path.split("/")[-depth:] for path in glob(spark, root, pattern))
    return sorted(
        "/".join(parts)
        for parts in relative_parts
        if not any(part.startswith((".", "_")) for part in parts)
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's non-hidden entries, or an empty list for a file."""
    return [f"{folder}/{name}" for name in list_matching(spark, folder, "*")]


def decode_uri(encoded: Column) -> Column:
    """Percent-decode a path, preserving ``+`` and any ``%`` that is not a valid escape."""
    well_formed = F.regexp_replace(encoded, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.replace(well_formed, F.lit("+"), F.lit("%2B")))


def list_files(
    spark: SparkSession, folders: Iterable[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list files as a DataFrame with a ``path`` column, without opening them."""
    roots = [escape_glob(folder) for folder in folders]
    files_df = spark.read.load(
        roots, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they are missing."""
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _open(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system, creating parent folders as needed."""
    (file_system, source_path), (_, target_path) = _open(spark, source), _open(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, unless the file exists."""
    file_system, hadoop_path = _open(spark, path)
    file_system.createNewFile(hadoop_path)


def encode_folder_name(value: str) -> str:
    """Any text as one visible folder name; a plain name like ``green-trip-data`` is kept."""
    name = quote(value, safe=" ")
    if name.startswith((".", "_")):
        return f"%{ord(name[0]):02X}{name[1:]}"
    return name or _EMPTY_NAME


def decode_folder_name(name: str) -> str:
    """Decode a name produced by :func:`encode_folder_name`."""
    return "" if name == _EMPTY_NAME else unquote(name)
