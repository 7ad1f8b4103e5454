"""What the queries return, stated a second time as plain DuckDB SQL.

The statements lie in the ``sql`` folder beside the code that they describe. They read the delivered
tables by name and favour being obviously right over being fast; the tests compare both versions.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The statement ``PACKAGE/NAME``, with every ``${PACKAGE/NAME}`` in it filled in likewise."""
    package, statement = name.split("/")
    text = (files("farelake") / package / "sql" / f"{statement}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+/\w+)\}", lambda match: load_sql(match[1]), text)
