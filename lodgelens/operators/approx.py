"""Approximate statistics for markets too large for exact ones.

``percentile_approx`` keeps a bounded sketch per group (relative rank error
about ``1 / accuracy``) and always returns an input value; HyperLogLog++
(``approx_count_distinct``) estimates distinct counts with fixed memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.market import PRICE_PERCENTILES

#: Sketch accuracy for approximate percentiles (rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10000
#: Target relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01


def _sketched(fraction: float, accuracy: int) -> Column:
    """Approximate percentile whose rank stays close to the wanted one among tied values.

    The sketch answers with the first value at or above the rank.  When the
    value a hundredth earlier differs but the one a hundredth later does not,
    the wanted rank lies at the very start of a run of ties, and the earlier
    value is the closer one.
    """
    around = [max(fraction - 0.01, 0.0), fraction, min(fraction + 0.01, 1.0)]
    q = F.percentile_approx("price", around, accuracy)
    return F.when(q[1] == q[2], q[0]).otherwise(q[1])


def approx_price_percentiles(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row of approximate price percentiles p25, p50, p75, p90 and p95."""
    return df.agg(*[_sketched(p / 100.0, accuracy).alias(f"p{p}") for p in PRICE_PERCENTILES])


def approx_neighborhood_medians(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per neighbourhood: rows and approximate median price."""
    return (
        df.filter(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            _sketched(0.5, accuracy).alias("approx_median_price"),
        )
    )


def approx_distinct_hosts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct hosts per neighbourhood, plus a whole-market row with a NULL name."""
    rolled = (
        df.rollup("neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.approx_count_distinct("host_id", rsd).alias("approx_hosts"),
            F.grouping("neighbourhood").alias("is_total"),
        )
        .filter((F.col("is_total") == 1) | F.col("neighbourhood").isNotNull())
    )
    return rolled.select("neighbourhood", "listing_count", "approx_hosts")
