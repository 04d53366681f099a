"""Beta prior of the rates of many groups, fitted to how much the groups differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def beta_prior(groups: DataFrame, size: str, hits: str) -> Column:
    """``struct(rate, weight)`` as a scalar: mean of the prior and the rows it is worth.

    ``groups`` has one row per group.  The weight follows from the variance
    between groups beyond what chance explains: groups that differ little are
    pulled strongly towards the common rate.  NULL when there are no rows.
    """
    n, x = F.col(size), F.col(hits)
    total = groups.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(x).alias("x"), F.sum(x * x / n).alias("square"),
        F.sum(n.cast("double") * n).alias("n2"),
    )
    rate = F.col("x") / F.col("n")
    noise = rate * (1 - rate)
    spread = F.col("square") - F.col("n") * rate * rate - (F.col("k") - 1) * noise
    between = F.greatest(spread / F.nullif(F.col("n") - F.col("n2") / F.col("n"), F.lit(0.0)), F.lit(0.0))
    weight = F.coalesce(noise / F.nullif(between, F.lit(0.0)) - 1, F.lit(1e6))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e6), weight))
    return total.filter("n > 0").select(F.struct(rate.alias("rate"), weight.alias("weight"))).scalar()
