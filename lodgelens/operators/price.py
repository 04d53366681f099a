"""Per-listing price features: per-person price, tier, z-scores and log price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.neighborhoods import neighborhood_stats

#: Price tiers, cheapest first; a listing falls in the first tier whose upper
#: quartile bound its price does not exceed.
PRICE_TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")


def price_per_person(df: DataFrame, guests: int = 2) -> DataFrame:
    """``price_per_person = price / guests`` (two guests by default)."""
    return df.withColumn("price_per_person", F.col("price") / F.lit(float(guests)))


def log_price(df: DataFrame) -> DataFrame:
    """``log_price = ln(1 + price)``."""
    return df.withColumn("log_price", F.log1p(F.col("price")))


def price_quartiles(df: DataFrame, approximate: bool = False):
    """Scalar-subquery column holding the 25th, 50th and 75th price percentiles.

    Exact percentiles interpolate linearly between order statistics; they keep
    one counter per distinct price, which suits prices.  ``approximate=True``
    swaps in ``percentile_approx`` for very high-cardinality columns.
    """
    fractions = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = F.percentile_approx("price", fractions, 10000) if approximate else F.percentile(F.col("price"), fractions)
    return df.select(agg.alias("q")).scalar()


def tier_column(price, quartiles):
    """Price tier from an array of the three quartile bounds, referenced once.

    ``<= q1`` Budget, ``<= q2`` Mid-Range, ``<= q3`` Premium, else Luxury; a
    NULL price gets a NULL tier.
    """
    above = F.aggregate(quartiles, F.lit(0), lambda acc, q: acc + F.when(price > q, 1).otherwise(0))
    tiers = F.array(*[F.lit(t) for t in PRICE_TIERS])
    return F.when(price.isNotNull(), F.element_at(tiers, above + 1))


def price_category(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Tier each row by the global price quartiles q1, q2, q3.

    ``<= q1`` Budget, ``<= q2`` Mid-Range, ``<= q3`` Premium, else Luxury.
    Equal prices always share a tier (unlike ``ntile``); a NULL price gets a
    NULL tier.  The quartiles are one scalar subquery, run once.
    """
    with_q = df.withColumn("_quartiles", price_quartiles(df, approximate))
    return with_q.withColumn("price_category", tier_column(F.col("price"), F.col("_quartiles"))).drop("_quartiles")


def zscore_from_stats(price: str = "price", mean: str = "neighborhood_avg_price", std: str = "neighborhood_price_std"):
    """``(price - mean) / std``, 0 when std is 0 or undefined, NULL without a group mean."""
    p, m, s = F.col(price), F.col(mean), F.col(std)
    return F.when(m.isNull(), F.lit(None).cast("double")).when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((p - m) / s)


def price_zscore(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Standardised price within the listing's neighbourhood.

    Group statistics are aggregated once and joined back on the neighbourhood
    rather than computed with a window, so a neighbourhood holding a large
    share of listings is pre-aggregated on the map side instead of landing in
    one task.  The join side is one row per neighbourhood; adaptive execution
    broadcasts it when its measured size allows.
    """
    stats = stats if stats is not None else neighborhood_stats(df)
    joined = df.join(
        stats.select("neighbourhood", "neighborhood_avg_price", "neighborhood_price_std"), "neighbourhood", "left"
    )
    return joined.select(*df.columns, zscore_from_stats().alias("price_zscore"))


def price_zscore_global(df: DataFrame) -> DataFrame:
    """Standardised price against all rows; NULL when the deviation is 0 or undefined."""
    st = df.select(F.struct(F.avg("price").alias("m"), F.stddev_samp("price").alias("s")).alias("st")).scalar()
    out = df.withColumn("_price_stats", st)
    z = F.try_divide(F.col("price") - F.col("_price_stats.m"), F.col("_price_stats.s"))
    return out.withColumn("price_zscore", z).drop("_price_stats")


def add_price_features(df: DataFrame, stats: DataFrame | None = None, guests: int = 2) -> DataFrame:
    """Add ``price_per_person``, ``price_category``, ``price_zscore`` and ``log_price``.

    The z-score is per neighbourhood when the column exists, otherwise global.
    Without a ``price`` column the input is returned unchanged.
    """
    if "price" not in df.columns:
        return df
    out = df.transform(price_per_person, guests).transform(price_category)
    if "neighbourhood" in df.columns:
        out = price_zscore(out, stats)
    else:
        out = price_zscore_global(out)
    return out.transform(log_price)


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.

PRICE_PER_PERSON_SQL = "SELECT id, scrape_id, price, price / 2.0 AS price_per_person FROM clean_listings"
LOG_PRICE_SQL = "SELECT id, scrape_id, price, ln(1 + price) AS log_price FROM clean_listings"
PRICE_CATEGORY_SQL = "SELECT id, scrape_id, price, price_category FROM enriched_listings"
PRICE_ZSCORE_SQL = "SELECT id, scrape_id, neighbourhood, price, price_zscore FROM enriched_listings"
PRICE_ZSCORE_GLOBAL_SQL = """
SELECT c.id, c.scrape_id, c.price, CASE WHEN st.s > 0 THEN (c.price - st.m) / st.s END AS price_zscore
FROM clean_listings c CROSS JOIN (SELECT avg(price) AS m, stddev_samp(price) AS s FROM clean_listings) st"""
