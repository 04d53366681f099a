"""Neighbourhood statistics, rankings and summaries.

All per-neighbourhood work is a hash aggregate with map-side partial
aggregation, so one neighbourhood holding a large share of the rows costs one
partial row per task, not one overloaded task.  Group keys that are NULL are
left out, as a group of "unknown place" carries no meaning.  Ranks are
computed on the aggregated table (one row per neighbourhood).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.stats import average_rank
from lodgelens.operators.cleaning import row_keys

KEY = "neighbourhood"


def _keyed(df: DataFrame, *keys: str) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def _optional(df: DataFrame, column: str, dtype: str):
    """The column if present, else a typed NULL (missing optional inputs)."""
    return F.col(column) if column in df.columns else F.lit(None).cast(dtype)


def neighborhood_stats(df: DataFrame) -> DataFrame:
    """Per neighbourhood: mean, exact median, sample std and count of price, and listing count."""
    return (
        _keyed(df, KEY)
        .groupBy(KEY)
        .agg(
            F.avg("price").alias("neighborhood_avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("neighborhood_median_price"),
            F.stddev_samp("price").alias("neighborhood_price_std"),
            F.count("price").alias("neighborhood_price_count"),
            F.count("id").alias("neighborhood_listing_count"),
        )
    )


def neighborhood_rank(df: DataFrame) -> DataFrame:
    """Neighbourhoods by mean price, highest first; ties share their average rank."""
    means = _keyed(df, KEY).groupBy(KEY).agg(F.avg("price").alias("avg_price"))
    return means.withColumn("neighborhood_rank", average_rank("avg_price"))


def ranked_neighborhood_stats(df: DataFrame) -> DataFrame:
    """``neighborhood_stats`` plus ``neighborhood_rank`` by mean price."""
    stats = neighborhood_stats(df)
    return stats.withColumn("neighborhood_rank", average_rank("neighborhood_avg_price"))


NEIGHBORHOOD_COLUMNS = (
    "neighborhood_avg_price",
    "neighborhood_median_price",
    "neighborhood_price_std",
    "neighborhood_price_count",
    "neighborhood_listing_count",
    "neighborhood_rank",
    "price_vs_neighborhood",
)


def relative_price(price: str = "price", mean: str = "neighborhood_avg_price"):
    """Percentage by which a price differs from a mean; NULL when the mean is 0 or NULL."""
    return F.try_divide(F.col(price) - F.col(mean), F.col(mean)) * F.lit(100.0)


def add_neighborhood_rankings(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Attach the neighbourhood statistics, rank and relative price to every row.

    A left join on the neighbourhood, so the row count is kept and a NULL key
    gets NULL statistics.  The joined side is one row per neighbourhood.
    """
    if KEY not in df.columns or "price" not in df.columns:
        return df
    stats = stats if stats is not None else ranked_neighborhood_stats(df)
    joined = df.join(stats, KEY, "left")
    return joined.select(
        *df.columns,
        *[F.col(c) for c in NEIGHBORHOOD_COLUMNS[:-1]],
        relative_price().alias("price_vs_neighborhood"),
    )


def price_vs_neighborhood(df: DataFrame) -> DataFrame:
    """Each row's price against its neighbourhood's mean price, in percent."""
    means = _keyed(df, KEY).groupBy(KEY).agg(F.avg("price").alias("neighborhood_avg_price"))
    return df.join(means, KEY, "left").select(
        *row_keys(df), KEY, "price", "neighborhood_avg_price", relative_price().alias("price_vs_neighborhood")
    )


def neighborhood_summary(listings: DataFrame) -> DataFrame:
    """Summary per neighbourhood of uncleaned listings, most expensive first.

    Zero prices count and NULL prices are skipped; reviews sum to 0 when all
    are missing.
    """
    return (
        _keyed(listings, KEY)
        .groupBy(KEY)
        .agg(
            F.count("id").alias("listing_count"),
            F.avg("price").alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("price").alias("price_std"),
            F.coalesce(F.sum(_optional(listings, "number_of_reviews", "bigint")), F.lit(0)).cast("bigint").alias(
                "total_reviews"
            ),
            F.avg(_optional(listings, "availability_365", "bigint")).alias("avg_availability"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), F.asc(KEY))
    )


def top_neighborhoods(df: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` neighbourhoods by mean price with statistics and overall rank.

    The rank is taken over all neighbourhoods before the cut; equal means are
    ordered by name.  The cut is a top-k (no full sort of the aggregate).
    """
    stats = (
        _keyed(df, KEY)
        .groupBy(KEY)
        .agg(
            F.avg("price").alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
            F.count("price").alias("listing_count"),
            F.stddev_samp("price").alias("price_std"),
            F.coalesce(F.sum(_optional(df, "number_of_reviews", "bigint")), F.lit(0)).cast("bigint").alias(
                "total_reviews"
            ),
            F.avg(_optional(df, "occupancy_rate", "double")).alias("avg_occupancy"),
        )
        .withColumn("rank", average_rank("avg_price"))
    )
    return stats.orderBy(F.round("avg_price", 9).desc_nulls_last(), F.asc(KEY)).limit(top_n)


def top_neighborhood(df: DataFrame) -> DataFrame:
    """One row: the neighbourhood with the highest mean price (``N/A`` when empty).

    Ties go to the name first in ascending order.
    """
    means = _keyed(df, KEY).groupBy(KEY).agg(F.avg("price").alias("avg_price")).filter(F.col("avg_price").isNotNull())
    best = F.min_by(F.col(KEY), F.struct(-F.round("avg_price", 9), F.col(KEY)))
    return means.agg(F.coalesce(best, F.lit("N/A")).alias("top_neighborhood"))


def seasonal_variation(summer: str = "summer_occupancy", winter: str = "winter_occupancy"):
    """Summer premium over winter in percent: 0 when winter is 0 or NULL."""
    s, w = F.col(summer), F.col(winter)
    return F.when(w > 0, (s - w) / w * F.lit(100.0)).otherwise(F.lit(0.0))


def neighborhood_seasonality(df: DataFrame) -> DataFrame:
    """Per neighbourhood: mean summer and winter occupancy and the summer premium."""
    return (
        _keyed(df, KEY)
        .groupBy(KEY)
        .agg(F.avg("summer_occupancy").alias("summer_occupancy"), F.avg("winter_occupancy").alias("winter_occupancy"))
        .withColumn("seasonal_variation", seasonal_variation())
    )


def revenue_by_neighborhood(df: DataFrame) -> DataFrame:
    """Per neighbourhood and room type: listings, mean occupancy, total and mean revenue potential."""
    return (
        _keyed(df, KEY, "room_type")
        .groupBy(KEY, "room_type")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("occupancy_rate").alias("avg_occupancy"),
            F.coalesce(F.sum("monthly_revenue_potential"), F.lit(0.0)).alias("total_revenue_potential"),
            F.avg("monthly_revenue_potential").alias("avg_revenue_potential"),
        )
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.

NEIGHBORHOOD_STATS_SQL = "SELECT * FROM nb_stats"
NEIGHBORHOOD_RANK_SQL = "SELECT neighbourhood, neighborhood_avg_price AS avg_price, neighborhood_rank FROM nb_ranked"
PRICE_VS_NEIGHBORHOOD_SQL = (
    "SELECT id, scrape_id, neighbourhood, price, neighborhood_avg_price, price_vs_neighborhood FROM enriched_listings"
)
NEIGHBORHOOD_SUMMARY_SQL = """
SELECT neighbourhood, count(id) AS listing_count, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS price_std,
       CAST(coalesce(sum(number_of_reviews), 0) AS BIGINT) AS total_reviews, avg(availability_365) AS avg_availability
FROM parsed_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood"""
TOP_NEIGHBORHOODS_SQL = """
SELECT neighbourhood, avg_price, median_price, listing_count, price_std, total_reviews, avg_occupancy, rank
FROM (
    SELECT *, CAST(rank() OVER (ORDER BY round(avg_price, 9) DESC) AS DOUBLE)
              + (count(*) OVER (PARTITION BY round(avg_price, 9)) - 1) / 2.0 AS rank
    FROM (
        SELECT neighbourhood, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price,
               count(price) AS listing_count, stddev_samp(price) AS price_std,
               CAST(coalesce(sum(number_of_reviews), 0) AS BIGINT) AS total_reviews,
               avg(occupancy_rate) AS avg_occupancy
        FROM enriched_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
    )
)
ORDER BY round(avg_price, 9) DESC, neighbourhood LIMIT 10"""
TOP_NEIGHBORHOOD_SQL = """
SELECT coalesce((
    SELECT neighbourhood FROM enriched_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
    HAVING avg(price) IS NOT NULL ORDER BY round(avg(price), 9) DESC, neighbourhood LIMIT 1
), 'N/A') AS top_neighborhood"""
_VARIATION_SQL = "CASE WHEN w > 0 THEN (s - w) / w * 100 ELSE 0.0 END"
NEIGHBORHOOD_SEASONALITY_SQL = f"""
SELECT neighbourhood, s AS summer_occupancy, w AS winter_occupancy, {_VARIATION_SQL} AS seasonal_variation
FROM (SELECT neighbourhood, avg(summer_occupancy) AS s, avg(winter_occupancy) AS w
      FROM enriched_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood)"""
REVENUE_BY_NEIGHBORHOOD_SQL = """
SELECT neighbourhood, room_type, count(*) AS listing_count, avg(occupancy_rate) AS avg_occupancy,
       coalesce(sum(monthly_revenue_potential), 0.0) AS total_revenue_potential,
       avg(monthly_revenue_potential) AS avg_revenue_potential
FROM enriched_listings WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood, room_type"""
