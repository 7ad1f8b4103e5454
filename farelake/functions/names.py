"""SQL quoting for identifiers and literals that come from data rather than from code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots."""
    return F.col(quote_identifier(name))
