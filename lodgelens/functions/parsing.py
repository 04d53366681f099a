"""Parsing of scraped text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_money(c: Column | str) -> Column:
    """Money text such as ``$1,250.00`` to a double.

    ``$`` and ``,`` are removed; an empty remainder is 0; NULL stays NULL.  Text
    that is not a number after removal raises (ANSI cast), as corrupt input
    should not turn into a silent NULL.  Numeric input is returned as a double.
    """
    col = F.col(c) if isinstance(c, str) else c
    # A character translation, not a regular expression: this runs on every
    # calendar row, the largest table.
    stripped = F.translate(col.cast("string"), "$,", "")
    return F.when(stripped == "", F.lit(0.0)).otherwise(stripped.cast("double"))


def parse_flag(c: Column | str) -> Column:
    """The calendar's ``t``/``f`` flag to a nullable boolean; anything else is NULL.

    Matching is exact and case-sensitive: ``T``, ``true``, blanks and NULL give
    NULL.  A plain boolean cast would accept too much.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "t", F.lit(True)).when(col == "f", F.lit(False))
