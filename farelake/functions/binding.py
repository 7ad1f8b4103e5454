"""Let bindings for intermediate values in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline ``value`` into a lambda, which evaluates it once per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
