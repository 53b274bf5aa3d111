"""Normalization of free-text names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs, line feeds, carriage returns and non-breaking spaces.
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"


def name_key(name: Column) -> Column:
    """Normalize ``name`` by collapsing whitespace, trimming and lowercasing."""
    return F.lower(F.trim(F.regexp_replace(name, _WHITESPACE_PATTERN, " ")))
