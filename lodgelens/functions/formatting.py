"""Text formatting of numbers for reports and advice strings.

All rounding is half to even on the printed digit (112.5 prints as 112),
which is what ``format_number`` and ``bround`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text printed for a missing statistic.
MISSING_TEXT = "nan"


def thousands_text(x: Column, decimals: int = 0) -> Column:
    """Number with comma thousands separators and fixed decimals; NULL prints as ``nan``."""
    return F.coalesce(F.format_number(x.cast("double"), decimals), F.lit(MISSING_TEXT))


def money_text(x: Column) -> Column:
    """``$`` then the amount with separators and two decimals, e.g. ``$1,234.50``; NULL prints as ``$nan``."""
    return F.concat(F.lit("$"), thousands_text(x, 2))


def plain_decimal_text(x: Column, decimals: int) -> Column:
    """Fixed decimals without separators, e.g. ``1234.5``; NULL prints as ``nan``."""
    return F.coalesce(F.regexp_replace(F.format_number(x.cast("double"), decimals), ",", ""), F.lit(MISSING_TEXT))


def whole_number_text(x: Column) -> Column:
    """Whole number without separators, rounded half to even (112.5 gives ``112``)."""
    return plain_decimal_text(x, 0)
