"""The enriched listings table that every analysis reads.

Plan shape, per 100 TB-class input:

* listings are cleaned with narrow transformations (no shuffle);
* one aggregate per neighbourhood feeds both the z-score and the ranking
  columns, and is joined back once (it is one row per neighbourhood, so
  adaptive execution broadcasts it when small and splits skew otherwise);
* the global price quartiles are a scalar subquery, not a join;
* the calendar and the reviews are each aggregated per listing before they
  meet the listings, so the large fact tables never join row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.cleaning import CLEAN_LISTINGS_CTE, clean_listings
from lodgelens.operators.neighborhoods import NEIGHBORHOOD_COLUMNS, ranked_neighborhood_stats, relative_price
from lodgelens.operators.occupancy import OCCUPANCY_COLUMNS, add_occupancy_metrics
from lodgelens.operators.price import price_quartiles, tier_column, zscore_from_stats
from lodgelens.operators.reviews import add_review_metrics

PRICE_FEATURE_COLUMNS = ("price_per_person", "price_category", "price_zscore", "log_price")
REVIEW_COLUMNS = ("review_count", "review_frequency")


def enrich_listings(
    listings: DataFrame,
    calendar: DataFrame | None = None,
    reviews: DataFrame | None = None,
    guests: int = 2,
) -> DataFrame:
    """Clean listings and add price, occupancy, review and neighbourhood features.

    ``listings`` is parsed (price a number); ``calendar`` parsed as well.  One
    output row per clean row, repeated ids included.  Statistics are over the
    clean rows.  The zero fill of missing numbers happens before the calendar
    and review columns are attached, so those stay NULL where a listing has no
    calendar rows or reviews.  Passing ``None`` for calendar or reviews leaves
    their columns out.
    """
    clean = clean_listings(listings)
    stats = ranked_neighborhood_stats(clean)
    q = price_quartiles(clean)
    price = F.col("price")
    # The quartiles are bound to one column so their subquery runs once.
    with_nb = clean.withColumn("_quartiles", q).join(stats, "neighbourhood", "left").select(
        *clean.columns,
        (price / F.lit(float(guests))).alias("price_per_person"),
        tier_column(price, F.col("_quartiles")).alias("price_category"),
        zscore_from_stats().alias("price_zscore"),
        F.log1p(price).alias("log_price"),
        *NEIGHBORHOOD_COLUMNS[:-1],
        relative_price().alias("price_vs_neighborhood"),
    )
    out = add_occupancy_metrics(with_nb, calendar)
    out = add_review_metrics(out, reviews)
    order = list(clean.columns) + list(PRICE_FEATURE_COLUMNS)
    if calendar is not None:
        order += list(OCCUPANCY_COLUMNS)
    if reviews is not None:
        order += list(REVIEW_COLUMNS)
    order += list(NEIGHBORHOOD_COLUMNS)
    return out.select(*order)


# DuckDB statement of the same enrichment, over views named like the raw
# tables.  The test suite runs it to cross-check the Spark plan.

#: Common table expressions up to ``enriched_listings``.
ENRICHED_LISTINGS_CTE = f"""{CLEAN_LISTINGS_CTE},
calendar_metrics AS (
    SELECT listing_id,
           1 - avg(CAST(available AS INTEGER)) AS occupancy_rate,
           avg(price) AS avg_calendar_price,
           count(date) AS calendar_days,
           1 - avg(CASE WHEN month(date) IN (6, 7, 8) THEN CAST(available AS INTEGER) END) AS summer_occupancy,
           1 - avg(CASE WHEN month(date) IN (12, 1, 2) THEN CAST(available AS INTEGER) END) AS winter_occupancy
    FROM parsed_calendar GROUP BY listing_id
),
review_activity AS (
    SELECT listing_id, review_count, first_review, last_review, months_active,
           review_count / months_active AS review_frequency
    FROM (
        SELECT listing_id, count(id) AS review_count, min(date) AS first_review, max(date) AS last_review,
               CASE WHEN date_diff('day', min(date), max(date)) / 30.0 < 1 THEN 1.0
                    ELSE date_diff('day', min(date), max(date)) / 30.0 END AS months_active
        FROM reviews GROUP BY listing_id
    )
),
nb_stats AS (
    SELECT neighbourhood,
           avg(price) AS neighborhood_avg_price,
           quantile_cont(price, 0.5) AS neighborhood_median_price,
           stddev_samp(price) AS neighborhood_price_std,
           count(price) AS neighborhood_price_count,
           count(id) AS neighborhood_listing_count
    FROM clean_listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
),
nb_ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY round(neighborhood_avg_price, 9) DESC) AS DOUBLE)
              + (count(*) OVER (PARTITION BY round(neighborhood_avg_price, 9)) - 1) / 2.0 AS neighborhood_rank
    FROM nb_stats
),
quartiles AS (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM clean_listings),
enriched_listings AS (
    SELECT c.*,
           c.price / 2.0 AS price_per_person,
           CASE WHEN c.price IS NULL THEN NULL WHEN c.price <= q.q[1] THEN 'Budget'
                WHEN c.price <= q.q[2] THEN 'Mid-Range' WHEN c.price <= q.q[3] THEN 'Premium'
                ELSE 'Luxury' END AS price_category,
           CASE WHEN s.neighborhood_avg_price IS NULL THEN NULL
                WHEN s.neighborhood_price_std IS NULL OR s.neighborhood_price_std = 0 THEN 0.0
                ELSE (c.price - s.neighborhood_avg_price) / s.neighborhood_price_std END AS price_zscore,
           ln(1 + c.price) AS log_price,
           m.occupancy_rate, m.avg_calendar_price, m.calendar_days, m.summer_occupancy, m.winter_occupancy,
           c.price * m.occupancy_rate * 30 AS monthly_revenue_potential,
           r.review_count, r.review_frequency,
           s.neighborhood_avg_price, s.neighborhood_median_price, s.neighborhood_price_std,
           s.neighborhood_price_count, s.neighborhood_listing_count, s.neighborhood_rank,
           (c.price - s.neighborhood_avg_price) / s.neighborhood_avg_price * 100 AS price_vs_neighborhood
    FROM clean_listings c
    CROSS JOIN quartiles q
    LEFT JOIN nb_ranked s ON s.neighbourhood = c.neighbourhood
    LEFT JOIN calendar_metrics m ON m.listing_id = c.id
    LEFT JOIN review_activity r ON r.listing_id = c.id
)"""

ENRICH_LISTINGS_SQL = f"WITH {ENRICHED_LISTINGS_CTE} SELECT * FROM enriched_listings"
ADD_PRICE_FEATURES_SQL = f"""WITH {ENRICHED_LISTINGS_CTE}
SELECT id, scrape_id, neighbourhood, price, price_per_person, price_category, price_zscore, log_price
FROM enriched_listings"""
ADD_OCCUPANCY_METRICS_SQL = f"""WITH {ENRICHED_LISTINGS_CTE}
SELECT id, scrape_id, price, occupancy_rate, avg_calendar_price, calendar_days, summer_occupancy,
       winter_occupancy, monthly_revenue_potential
FROM enriched_listings"""
ADD_REVIEW_METRICS_SQL = f"WITH {ENRICHED_LISTINGS_CTE} SELECT id, scrape_id, review_count, review_frequency FROM enriched_listings"
ADD_NEIGHBORHOOD_RANKINGS_SQL = f"""WITH {ENRICHED_LISTINGS_CTE}
SELECT id, scrape_id, neighbourhood, price, neighborhood_avg_price, neighborhood_median_price,
       neighborhood_price_std, neighborhood_price_count, neighborhood_listing_count, neighborhood_rank,
       price_vs_neighborhood
FROM enriched_listings"""


def with_views(select_sql: str) -> str:
    """A complete DuckDB statement: the standard views, then ``select_sql`` over them.

    The views are ``parsed_listings``, ``parsed_calendar``, ``clean_listings``,
    ``calendar_metrics``, ``review_activity``, ``nb_stats``, ``nb_ranked`` and
    ``enriched_listings``, all over the raw ``listings``, ``calendar`` and
    ``reviews`` tables.
    """
    return f"WITH {ENRICHED_LISTINGS_CTE}\n{select_sql}"
