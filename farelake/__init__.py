"""Load, validate, summarise and analyse monthly taxi trip files with PySpark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
