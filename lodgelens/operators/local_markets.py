"""Candidate prices scored within the city or district that a host names.

A probe may name a city, a district, both or neither.  Each listing therefore
belongs to up to four markets, and every market that a probe names becomes a
ready one: listings are counted per market, neighbourhood, room type and price,
and a probe meets the counts of its own market by plain equality, wildcards
included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.positioning import position_among, room_type_matches

MARKET = ["city", "district"]


def _within(value: str) -> Column:
    """Text that names a value of one market; NULL for NULL."""
    return F.when(F.col(value).isNotNull(), F.to_json(F.struct(*MARKET, F.col(value).alias("value"))))


def _market_cells(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Listing rows counted per wanted market, neighbourhood, room type and price."""
    kinds = ["neighbourhood", "room_type", "price"]
    counted = listings.select(F.col("city"), F.col("neighbourhood_group_cleansed").alias("district"), *kinds).groupBy(
        *MARKET, *kinds).agg(F.count("*").alias("n"))
    # A missing city or district is in no market that names one.
    levels = F.array(*(F.struct(*(F.col(c) if named else F.lit(None).cast("string").alias(c) for c, named in zip(MARKET, names, strict=True)),
                                (F.lit(True) if not any(names) else F.forall(
                                    F.array(*(F.col(c) for c, named in zip(MARKET, names, strict=True) if named)), F.isnotnull)).alias("_real"))
                       for names in ((False, False), (True, False), (False, True), (True, True))))
    spread = counted.select(*kinds, "n", F.inline(levels)).filter("_real")
    wanted = markets.toDF("_city", "_district")
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("district").eqNullSafe(F.col("_district"))
    return spread.join(wanted, same, "left_semi").groupBy(*MARKET, *kinds).agg(F.sum("n").alias("n"))


def competitive_position_by_city(listings: DataFrame, probes: DataFrame) -> DataFrame:
    """Every probe with its comparables' count, mean and median price, its own standing and advice.

    Comparables are the market's listings in the probe's neighbourhood or with
    a room type that contains a match of the probe's pattern.  A NULL city or
    district sets no limit; a NULL neighbourhood or pattern matches nothing.
    """
    cells = _market_cells(listings, probes.select(*MARKET).distinct())
    patterns = probes.filter("room_type is not null").select(F.col("room_type").alias("pattern")).distinct()
    kinds = room_type_matches(patterns, cells.filter("room_type is not null").select("room_type").distinct())
    wanted = probes.select(*MARKET, F.col("room_type").alias("pattern")).distinct().join(kinds, "pattern")
    matches = wanted.select(_within("pattern").alias("pattern"), _within("room_type").alias("room_type"))
    keys = [_within("neighbourhood").alias("neighbourhood"), _within("room_type").alias("room_type"), "price"]
    scored = position_among(cells.select(*keys, "n"), probes.select(*keys).distinct(), matches)
    own = {"neighbourhood": "_neighbourhood", "room_type": "_room_type", "price": "_price"}
    same = _within("neighbourhood").eqNullSafe(F.col("_neighbourhood")) & _within("room_type").eqNullSafe(F.col("_room_type"))
    results = [c for c in scored.columns if c not in own]
    return probes.join(scored.withColumnsRenamed(own), same & F.col("price").eqNullSafe(F.col("_price"))).select(*probes.columns, *results)


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views`` and
# the probes, used by the test suite to cross-check the Spark operator.  It
# pairs every probe with every listing.

COMPETITIVE_POSITION_BY_CITY_SQL = """
, counted AS (
    SELECT p.*, count(e.id)::BIGINT AS comparable_count, avg(e.price) AS market_avg, quantile_cont(e.price, 0.5) AS market_median,
           count(e.price) AS n, count(*) FILTER (WHERE e.price < p.price) AS lt, count(*) FILTER (WHERE e.price <= p.price) AS le
    FROM price_probes p LEFT JOIN enriched_listings e
      ON (p.city IS NULL OR e.city = p.city) AND (p.district IS NULL OR e.neighbourhood_group_cleansed = p.district)
     AND (coalesce(e.neighbourhood = p.neighbourhood, false) OR coalesce(regexp_matches(e.room_type, p.room_type, 'i'), false))
    GROUP BY ALL
), scored AS (
    SELECT * EXCLUDE (n, lt, le), CASE WHEN price IS NOT NULL THEN (lt + le + (le > lt)::INT) * 50.0 / nullif(n, 0) END AS price_percentile
    FROM counted
)
SELECT *, (price - market_avg) / market_avg * 100 AS price_vs_average,
       CASE WHEN price_percentile IS NULL THEN NULL
            WHEN price_percentile <= 25 THEN 'Budget (Bottom 25%)' WHEN price_percentile <= 50 THEN 'Below Average'
            WHEN price_percentile <= 75 THEN 'Above Average' ELSE 'Premium (Top 25%)' END AS position,
       CASE WHEN market_median IS NULL OR price IS NULL THEN NULL
            WHEN price < market_median * 0.8 THEN 'Consider increasing price. You''re 20%+ below median ($' || format('{:.0f}', market_median) || ')'
            WHEN price > market_median * 1.5 THEN 'Price is premium. Ensure quality justifies $' || format('{:.0f}', price - market_median) || ' above median'
            ELSE 'Price is competitive within market range' END AS recommendation,
       CASE WHEN comparable_count = 0 THEN 'No comparable listings found' END AS error
FROM scored"""
