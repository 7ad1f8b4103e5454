"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.names import column


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Encode a text column as UTF-8, replacing nulls with empty bytes."""
    return text_or_empty(name).cast("binary")
