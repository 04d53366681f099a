"""Market-wide statistics: totals, occupancy, seasonality, price distribution, room types.

Global results are single aggregates (partial aggregation per task, one small
final merge).  Where one result needs another grouped result (the top
neighbourhood, the dominant room type) it enters as a scalar subquery, so no
cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.stats import kurtosis_unbiased, skewness_unbiased
from lodgelens.operators.cleaning import row_keys
from lodgelens.operators.neighborhoods import seasonal_variation, top_neighborhood

#: Percentiles reported by the price distribution.
PRICE_PERCENTILES = (25, 50, 75, 90, 95)

#: Name used when a market has no rows.
NOT_AVAILABLE = "N/A"


def market_totals(df: DataFrame) -> DataFrame:
    """One row: listing rows, exact distinct hosts, mean, median, min and max price."""
    return df.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.countDistinct("host_id").alias("total_hosts"),
        F.avg("price").alias("avg_price"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def average_occupancy_column(df: DataFrame):
    """Aggregate: mean occupancy, from the calendar rate if present, else availability."""
    if "occupancy_rate" in df.columns:
        return F.avg("occupancy_rate")
    if "availability_365" in df.columns:
        return F.lit(1.0) - F.avg("availability_365") / F.lit(365.0)
    return F.lit(0.0)


def average_occupancy(df: DataFrame) -> DataFrame:
    """One row: unweighted mean of the listings' occupancy rates."""
    return df.agg(average_occupancy_column(df).alias("avg_occupancy"))


def seasonality(df: DataFrame) -> DataFrame:
    """One row: mean summer and winter occupancy and the summer premium in percent."""
    return df.agg(
        F.avg("summer_occupancy").alias("summer_occupancy"), F.avg("winter_occupancy").alias("winter_occupancy")
    ).withColumn("seasonal_variation", seasonal_variation())


def price_statistics(df: DataFrame) -> DataFrame:
    """One row: mean, median, std, min, max, percentiles and bias-corrected shape of price."""
    fractions = F.array(*[F.lit(p / 100.0) for p in PRICE_PERCENTILES])
    stats = df.agg(
        F.avg("price").alias("mean"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.percentile(F.col("price"), fractions).alias("pct"),
        skewness_unbiased("price").alias("skewness"),
        kurtosis_unbiased("price").alias("kurtosis"),
    )
    return stats.select(
        "mean",
        "median",
        "std",
        "min",
        "max",
        *[F.col("pct")[i].alias(f"p{p}") for i, p in enumerate(PRICE_PERCENTILES)],
        "skewness",
        "kurtosis",
    )


def price_by_room_type(df: DataFrame) -> DataFrame:
    """Per room type: mean and median price and the number of prices."""
    return (
        df.filter(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(
            F.avg("price").alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
            F.count("price").alias("count"),
        )
    )


def _share(count: str = "count"):
    """Group count over the total of all group counts, in percent (on an aggregate)."""
    return F.col(count) / F.sum(count).over(Window.partitionBy()) * F.lit(100.0)


def market_share(listings: DataFrame) -> DataFrame:
    """Per raw room type: rows and share of all rows with a room type."""
    counts = listings.filter(F.col("room_type").isNotNull()).groupBy("room_type").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("market_share", _share())


def room_type_summary(listings: DataFrame) -> DataFrame:
    """Per raw room type: listings, mean and median price, mean reviews and market share."""
    reviews = F.col("number_of_reviews") if "number_of_reviews" in listings.columns else F.lit(None).cast("bigint")
    counts = (
        listings.filter(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(
            F.count("id").alias("count"),
            F.avg("price").alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
            F.avg(reviews).alias("avg_reviews"),
        )
    )
    return counts.withColumn("market_share", _share())


def room_type_counts(df: DataFrame) -> DataFrame:
    """Rows per non-NULL room type."""
    return df.filter(F.col("room_type").isNotNull()).groupBy("room_type").agg(F.count(F.lit(1)).alias("count"))


def dominant_room_type(df: DataFrame) -> DataFrame:
    """One row: the most frequent room type; ties go to the first name; ``N/A`` when empty."""
    best = F.min_by(F.col("room_type"), F.struct(-F.col("count"), F.col("room_type")))
    return room_type_counts(df).agg(F.coalesce(best, F.lit(NOT_AVAILABLE)).alias("dominant_room_type"))


def room_type_distribution(df: DataFrame) -> DataFrame:
    """Per room type: rows and percentage of all rows, no price cap."""
    return room_type_counts(df).withColumn("percentage", _share())


def market_overview(df: DataFrame) -> DataFrame:
    """One row of ten headline values about the market.

    Size and price level come from one aggregate; the top neighbourhood and
    the dominant room type are scalar subqueries over their own aggregates.
    Empty input gives zero counts, NULL statistics and ``N/A`` names.
    """
    top = top_neighborhood(df).scalar()
    dominant = dominant_room_type(df).scalar()
    has_seasons = "summer_occupancy" in df.columns and "winter_occupancy" in df.columns
    base = df.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.countDistinct("host_id").alias("total_hosts"),
        F.avg("price").alias("avg_price"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        average_occupancy_column(df).alias("avg_occupancy"),
        (F.avg("summer_occupancy") if has_seasons else F.lit(None).cast("double")).alias("summer_occupancy"),
        (F.avg("winter_occupancy") if has_seasons else F.lit(None).cast("double")).alias("winter_occupancy"),
    )
    named = base.select("*", top.alias("top_neighborhood"), dominant.alias("dominant_room_type"))
    return named.select(
        "total_listings",
        "total_hosts",
        "avg_price",
        "median_price",
        "min_price",
        "max_price",
        "top_neighborhood",
        F.col("dominant_room_type").alias("most_common_room_type"),
        "dominant_room_type",
        "avg_occupancy",
        seasonal_variation().alias("seasonal_premium"),
    )


def estimate_revenue(df: DataFrame, occupancy: float | Column = 0.7) -> DataFrame:
    """Revenue estimates per row at an assumed occupancy (70 percent by default).

    ``occupancy`` is a fraction, either one number for every row or a column
    (for instance each listing's own ``occupancy_rate``).
    """
    rate = occupancy if isinstance(occupancy, Column) else F.lit(float(occupancy))
    daily = F.col("price") * rate
    return df.select(
        *row_keys(df),
        F.col("price").alias("nightly_rate"),
        (rate * F.lit(100.0)).alias("occupancy_rate"),
        daily.alias("daily_revenue"),
        (daily * F.lit(7.0)).alias("weekly_revenue"),
        (daily * F.lit(30.0)).alias("monthly_revenue"),
        (daily * F.lit(365.0)).alias("annual_revenue"),
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.

MARKET_TOTALS_SQL = """
SELECT count(*) AS total_listings, count(DISTINCT host_id) AS total_hosts, avg(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM enriched_listings"""
AVERAGE_OCCUPANCY_SQL = "SELECT avg(occupancy_rate) AS avg_occupancy FROM enriched_listings"
SEASONALITY_SQL = """
SELECT s AS summer_occupancy, w AS winter_occupancy, CASE WHEN w > 0 THEN (s - w) / w * 100 ELSE 0.0 END AS seasonal_variation
FROM (SELECT avg(summer_occupancy) AS s, avg(winter_occupancy) AS w FROM enriched_listings)"""
PRICE_STATISTICS_SQL = """
SELECT avg(price) AS mean, quantile_cont(price, 0.5) AS median, stddev_samp(price) AS std,
       min(price) AS min, max(price) AS max,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       quantile_cont(price, 0.9) AS p90, quantile_cont(price, 0.95) AS p95,
       CASE WHEN count(price) >= 3 THEN coalesce(skewness(price), 0.0) END AS skewness,
       CASE WHEN count(price) >= 4 THEN coalesce(kurtosis(price), 0.0) END AS kurtosis
FROM enriched_listings"""
PRICE_BY_ROOM_TYPE_SQL = """
SELECT room_type, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price, count(price) AS count
FROM enriched_listings WHERE room_type IS NOT NULL GROUP BY room_type"""
MARKET_SHARE_SQL = """
SELECT room_type, count, count * 100.0 / sum(count) OVER () AS market_share
FROM (SELECT room_type, count(*) AS count FROM parsed_listings WHERE room_type IS NOT NULL GROUP BY room_type)"""
ROOM_TYPE_SUMMARY_SQL = """
SELECT room_type, count, avg_price, median_price, avg_reviews, count * 100.0 / sum(count) OVER () AS market_share
FROM (SELECT room_type, count(id) AS count, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price,
             avg(number_of_reviews) AS avg_reviews
      FROM parsed_listings WHERE room_type IS NOT NULL GROUP BY room_type)"""
DOMINANT_ROOM_TYPE_SQL = """
SELECT coalesce((
    SELECT room_type FROM enriched_listings WHERE room_type IS NOT NULL GROUP BY room_type
    ORDER BY count(*) DESC, room_type LIMIT 1
), 'N/A') AS dominant_room_type"""
ROOM_TYPE_DISTRIBUTION_SQL = """
SELECT room_type, count, count * 100.0 / sum(count) OVER () AS percentage
FROM (SELECT room_type, count(*) AS count FROM enriched_listings WHERE room_type IS NOT NULL GROUP BY room_type)"""
MARKET_OVERVIEW_SQL = f"""
SELECT t.total_listings, t.total_hosts, t.avg_price, t.median_price, t.min_price, t.max_price,
       n.top_neighborhood, d.dominant_room_type AS most_common_room_type, d.dominant_room_type,
       o.avg_occupancy, s.seasonal_variation AS seasonal_premium
FROM ({MARKET_TOTALS_SQL}) t, ({AVERAGE_OCCUPANCY_SQL}) o, ({SEASONALITY_SQL}) s,
     ({DOMINANT_ROOM_TYPE_SQL}) d,
     (SELECT coalesce((
         SELECT neighbourhood FROM enriched_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
         HAVING avg(price) IS NOT NULL ORDER BY round(avg(price), 9) DESC, neighbourhood LIMIT 1
     ), 'N/A') AS top_neighborhood) n"""
ESTIMATE_REVENUE_SQL = """
SELECT id, scrape_id, price AS nightly_rate, 0.7 * 100 AS occupancy_rate, price * 0.7 AS daily_revenue,
       price * 0.7 * 7 AS weekly_revenue, price * 0.7 * 30 AS monthly_revenue, price * 0.7 * 365 AS annual_revenue
FROM enriched_listings"""


def host_concentration(df: DataFrame) -> DataFrame:
    """Per host: distinct listings, listing rows and share of all rows, largest hosts first.

    Shows how much of the market management hosts hold.  Distinct counts per
    host are pre-aggregated on ``(host_id, id)``, so a host owning a large
    share of listings does not concentrate in one task; the total for the
    share is one scalar subquery, bound once.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    per_host = (
        df.filter(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.countDistinct("id").alias("listing_count"), F.count(F.lit(1)).alias("listing_rows"))
        .withColumn("_total", total)
    )
    return per_host.select(
        "host_id",
        "listing_count",
        "listing_rows",
        (F.col("listing_rows") / F.col("_total") * F.lit(100.0)).alias("market_share"),
    ).orderBy(F.desc("listing_count"), F.desc("listing_rows"), "host_id")


HOST_CONCENTRATION_SQL = """
SELECT host_id, count(DISTINCT id) AS listing_count, count(*) AS listing_rows,
       count(*) * 100.0 / (SELECT count(*) FROM enriched_listings) AS market_share
FROM enriched_listings WHERE host_id IS NOT NULL GROUP BY host_id"""


def superhost_comparison(df: DataFrame) -> DataFrame:
    """Superhosts against other hosts: listing rows, mean and median price, occupancy and rating.

    Rows are grouped by the raw ``host_is_superhost`` flag (``t``/``f``);
    rows without a flag are left out.  The mean rating skips ratings of 0,
    which is how cleaning stores a missing rating.  One hash aggregate with
    two groups.
    """
    rating = F.col("review_scores_rating") if "review_scores_rating" in df.columns else F.lit(None).cast("double")
    occ = F.col("occupancy_rate") if "occupancy_rate" in df.columns else F.lit(None).cast("double")
    return (
        df.filter(F.col("host_is_superhost").isin("t", "f"))
        .groupBy((F.col("host_is_superhost") == "t").alias("is_superhost"))
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("price").alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
            F.avg(occ).alias("avg_occupancy"),
            F.avg(F.when(rating > 0, rating)).alias("avg_rating"),
        )
    )


SUPERHOST_COMPARISON_SQL = """
SELECT host_is_superhost = 't' AS is_superhost, count(*) AS listing_count, avg(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price, avg(occupancy_rate) AS avg_occupancy,
       avg(CASE WHEN review_scores_rating > 0 THEN review_scores_rating END) AS avg_rating
FROM enriched_listings WHERE host_is_superhost IN ('t', 'f') GROUP BY 1"""
