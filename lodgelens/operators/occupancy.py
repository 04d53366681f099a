"""Calendar occupancy per listing and its attachment to listings.

The calendar is the large fact table.  It is scanned once: one conditional
hash aggregate yields the overall rate, the mean calendar price, the night
count and both seasonal rates.  Partial aggregation on the map side means a
listing that reports many units per night (and so many rows) still produces
one partial row per task.  Only the per-listing aggregate is joined to the
listings, never the raw calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.stats import occupancy_rate
from lodgelens.operators.cleaning import row_keys
from lodgelens.operators.scrapes import latest_scrapes

#: Months pooled into each season, any year.  November is not winter.
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)

OCCUPANCY_COLUMNS = (
    "occupancy_rate",
    "avg_calendar_price",
    "calendar_days",
    "summer_occupancy",
    "winter_occupancy",
    "monthly_revenue_potential",
)


def calendar_metrics(calendar: DataFrame) -> DataFrame:
    """Per listing: overall and seasonal occupancy, mean calendar price and rows."""
    available = F.col("available")
    month = F.month("date")
    return calendar.groupBy("listing_id").agg(
        occupancy_rate(available).alias("occupancy_rate"),
        F.avg("price").alias("avg_calendar_price"),
        F.count("date").alias("calendar_days"),
        occupancy_rate(available, month.isin(*SUMMER_MONTHS)).alias("summer_occupancy"),
        occupancy_rate(available, month.isin(*WINTER_MONTHS)).alias("winter_occupancy"),
    )


def listing_occupancy(calendar: DataFrame) -> DataFrame:
    """Per listing: share of nights booked, mean calendar price and calendar rows."""
    return calendar_metrics(calendar).select("listing_id", "occupancy_rate", "avg_calendar_price", "calendar_days")


def seasonal_occupancy(calendar: DataFrame) -> DataFrame:
    """Per listing: occupancy in June-August and in December-February, years pooled."""
    return calendar_metrics(calendar).select("listing_id", "summer_occupancy", "winter_occupancy")


def revenue_potential_column(price: str = "price", rate: str = "occupancy_rate", days: int = 30):
    """``price * occupancy_rate * days``; NULL without an occupancy rate."""
    return F.col(price) * F.col(rate) * F.lit(float(days))


def _key_column(df: DataFrame) -> str:
    return "id" if "id" in df.columns else df.columns[0]


def add_occupancy_metrics(listings: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Left-join the calendar aggregate on ``id = listing_id`` and add revenue potential.

    Listings without calendar rows get NULL in all six columns, not 0.  With
    no calendar at all (``None``) the listings are returned unchanged.
    """
    if calendar is None:
        return listings
    key = _key_column(listings)
    metrics = calendar_metrics(calendar)
    joined = listings.join(metrics, listings[key] == metrics["listing_id"], "left")
    return joined.select(
        *[listings[c] for c in listings.columns],
        "occupancy_rate",
        "avg_calendar_price",
        "calendar_days",
        "summer_occupancy",
        "winter_occupancy",
        revenue_potential_column().alias("monthly_revenue_potential"),
    )


def revenue_potential(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per listing row: occupancy and monthly revenue potential from its listed price."""
    rates = listing_occupancy(calendar).select("listing_id", "occupancy_rate")
    joined = listings.join(rates, listings["id"] == rates["listing_id"], "left")
    return joined.select(
        *row_keys(listings), "price", "occupancy_rate", revenue_potential_column().alias("monthly_revenue_potential")
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.

LISTING_OCCUPANCY_SQL = "SELECT listing_id, occupancy_rate, avg_calendar_price, calendar_days FROM calendar_metrics"
SEASONAL_OCCUPANCY_SQL = "SELECT listing_id, summer_occupancy, winter_occupancy FROM calendar_metrics"
REVENUE_POTENTIAL_SQL = "SELECT id, scrape_id, price, occupancy_rate, monthly_revenue_potential FROM enriched_listings"


def monthly_calendar_trend(calendar: DataFrame) -> DataFrame:
    """Per calendar month: nights, booked share and mean calendar price.

    The seasonal curve of occupancy and price.  One hash aggregate over the
    calendar with a handful of groups per year, so partial aggregation keeps
    the shuffle to a few rows per task.
    """
    return (
        calendar.withColumn("month", F.trunc("date", "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("nights"),
            occupancy_rate(F.col("available")).alias("booked_share"),
            F.avg("price").alias("avg_price"),
        )
        .orderBy("month")
    )


MONTHLY_CALENDAR_TREND_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS nights,
       1 - avg(CAST(available AS INTEGER)) AS booked_share, avg(price) AS avg_price
FROM parsed_calendar GROUP BY 1"""


def weekday_price_premium(calendar: DataFrame) -> DataFrame:
    """Per day of the week (1 = Monday ... 7 = Sunday): nights, mean calendar price and premium.

    ``premium`` is the day's mean price over the mean of all priced nights,
    minus one, in percent; weekend nights usually carry a positive premium.
    One hash aggregate with seven groups; the overall mean is a scalar
    subquery bound once.
    """
    overall = calendar.select(F.avg("price")).scalar()
    iso_day = (F.dayofweek("date") + 5) % 7 + 1
    per_day = (
        calendar.groupBy(iso_day.cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("nights"), F.avg("price").alias("avg_price"))
        .withColumn("_overall", overall)
    )
    premium = F.try_divide(F.col("avg_price"), F.col("_overall")) * F.lit(100.0) - F.lit(100.0)
    return per_day.select("weekday", "nights", "avg_price", premium.alias("premium")).orderBy("weekday")


WEEKDAY_PRICE_PREMIUM_SQL = """
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS nights, avg(price) AS avg_price,
       avg(price) / (SELECT avg(price) FROM parsed_calendar) * 100 - 100 AS premium
FROM parsed_calendar GROUP BY 1"""


def neighborhood_price_trend(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per neighbourhood and calendar month: nights, booked share and mean calendar price.

    Each calendar row takes the neighbourhood of its listing's newest scrape,
    so a listing is counted in one place.  The id-to-neighbourhood table is
    one row per listing; adaptive execution broadcasts it when small and
    splits a listing with very many calendar rows otherwise.
    """
    places = latest_scrapes(listings.select("id", "last_scraped", "scrape_id", "neighbourhood")).filter(
        F.col("neighbourhood").isNotNull()
    )
    placed = calendar.join(places.select("id", "neighbourhood"), calendar["listing_id"] == places["id"], "inner")
    return (
        placed.withColumn("month", F.trunc("date", "month"))
        .groupBy("neighbourhood", "month")
        .agg(
            F.count(F.lit(1)).alias("nights"),
            occupancy_rate(F.col("available")).alias("booked_share"),
            F.avg("price").alias("avg_price"),
        )
    )


NEIGHBORHOOD_PRICE_TREND_SQL = """
SELECT l.neighbourhood, CAST(date_trunc('month', c.date) AS DATE) AS month, count(*) AS nights,
       1 - avg(CAST(c.available AS INTEGER)) AS booked_share, avg(c.price) AS avg_price
FROM parsed_calendar c
JOIN (SELECT id, neighbourhood FROM parsed_listings
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) = 1) l
  ON l.id = c.listing_id
WHERE l.neighbourhood IS NOT NULL
GROUP BY 1, 2"""
