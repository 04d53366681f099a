"""Statistical column expressions that Spark lacks in the form needed here."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def occupancy_rate(available: Column, condition: Column | None = None) -> Column:
    """Aggregate: share of nights booked or blocked, ``1 - mean(available)``.

    Rows with a NULL flag are skipped; NULL when no row has a flag.  With
    ``condition`` only the matching rows count (a seasonal occupancy).
    """
    flag = available.cast("int")
    if condition is not None:
        flag = F.when(condition, flag)
    return F.lit(1.0) - F.avg(flag)


def average_rank(value: str, descending: bool = True, digits: int = 9) -> Column:
    """Window expression: rank of ``value`` where ties share their average rank.

    Values are compared after rounding to ``digits`` places so that summation
    order cannot split a tie.  Two values tied for first both get 1.5 and the
    next gets 3.  NULL values get NULL.  Meant for aggregated tables (one row
    per group), since the window spans the whole input.
    """
    key = F.round(F.col(value), digits)
    order = key.desc() if descending else key.asc()
    ranked = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(key))
    return F.when(key.isNotNull(), ranked.cast("double") + (ties - 1).cast("double") / 2.0)


def skewness_unbiased(x: Column | str) -> Column:
    """Aggregate: bias-corrected sample skewness ``g1 * sqrt(n(n-1)) / (n-2)``.

    NULL for fewer than three values, 0 on constant values.
    """
    col = F.col(x) if isinstance(x, str) else x
    n = F.count(col).cast("double")
    # Spark's population skewness is NULL when the variance is 0.
    g1 = F.coalesce(F.skewness(col), F.lit(0.0))
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def kurtosis_unbiased(x: Column | str) -> Column:
    """Aggregate: bias-corrected excess kurtosis ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``.

    NULL for fewer than four values, 0 on constant values.
    """
    col = F.col(x) if isinstance(x, str) else x
    n = F.count(col).cast("double")
    # Spark's population excess kurtosis is NULL when the variance is 0.
    g2 = F.kurtosis(col)
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n >= 4, F.coalesce(corrected, F.lit(0.0)))


def histogram_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin index in ``[0, bins)`` of ``x`` for equal-width bins starting at ``lo``.

    Bin ``i`` holds ``lo + i*w <= x < lo + (i+1)*w`` and the last bin also holds
    the maximum.  The first estimate ``floor((x - lo) / w)`` is corrected by one
    step either way so that values sitting exactly on an edge land where the
    edge comparison puts them, whatever the division rounded to.
    """
    guess = F.least(F.floor((x - lo) / width).cast("int"), F.lit(bins - 1))
    guess = F.greatest(guess, F.lit(0))
    lower = F.when(x < lo + guess.cast("double") * width, guess - 1).otherwise(guess)
    return F.when(
        (lower < bins - 1) & (x >= lo + (lower + 1).cast("double") * width), lower + 1
    ).otherwise(lower)
