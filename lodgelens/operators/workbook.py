"""Dashboard sheets over listing-nights: listings paired with their calendar rows.

Every sheet is defined over the inner join of uncleaned listings and calendar
rows, so a listing's price weighs by its number of calendar rows and listings
without calendar rows drop out.  The row-level join is only materialised by
``listing_days`` itself.  The sheets aggregate the calendar per listing first
(nights per listing, or price sums per listing and week) and join that much
smaller table, giving the same weighted results without the fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Zipcodes shown on the zipcode map sheet by default.
MAP_ZIPCODES = tuple(range(90101, 90128))
#: Week starts shown on the weekly revenue sheet by default (inclusive).
WEEK_RANGE = ("2016-01-13", "2016-12-30")
#: Bedroom counts shown on the listings-per-bedroom sheet.
BEDROOM_RANGE = (1, 6)

LISTING_DAY_COLUMNS = ("id", "scrape_id", "neighbourhood", "zipcode", "bedrooms", "room_type", "price")


def listing_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every listing row paired with each of its calendar rows; both prices kept.

    Tasks hold their share of the listings and let calendar rows pass by, unsorted, so a listing with very many
    rows per night takes no more memory than others.  Adaptive execution splits the partition of such a listing.
    """
    left = listings.select(*LISTING_DAY_COLUMNS).hint("shuffle_hash")
    right = calendar.select("listing_id", "date", "available", F.col("price").alias("calendar_price"))
    return left.join(right, left["id"] == right["listing_id"], "inner").select(
        *LISTING_DAY_COLUMNS, "date", "available", "calendar_price"
    )


def listing_nights(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listing rows that have calendar rows, with their number of calendar rows (``nights``).

    The compact form of listing-nights: the calendar is counted per listing
    (partial aggregation absorbs a listing with very many rows) and joined to
    the listings, so every weighted sheet reads one row per listing row.
    """
    nights = calendar.groupBy("listing_id").agg(F.count(F.lit(1)).alias("nights"))
    left = listings.select("id", "price", "zipcode", "bedrooms")
    return left.join(nights, left["id"] == nights["listing_id"], "inner").drop("listing_id")


def _weighted_mean_price():
    """Mean of the listing price over listing-nights, from per-listing night counts."""
    price, nights = F.col("price"), F.col("nights")
    return F.try_divide(F.sum(price * nights), F.sum(F.when(price.isNotNull(), nights)))


def avg_price_by_zipcode_from_nights(nights: DataFrame) -> DataFrame:
    """``avg_price_by_zipcode`` from ``listing_nights``."""
    return (
        nights.filter(F.col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(_weighted_mean_price().alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), "zipcode")
    )


def avg_price_by_zipcode(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean listing price per zipcode over listing-nights, highest first."""
    return avg_price_by_zipcode_from_nights(listing_nights(listings, calendar))


def zipcode_price_map_from_nights(nights: DataFrame, zipcodes=MAP_ZIPCODES) -> DataFrame:
    """``zipcode_price_map`` from ``listing_nights``."""
    return (
        nights.filter(F.col("zipcode").isin(*zipcodes))
        .groupBy("zipcode")
        .agg(_weighted_mean_price().alias("avg_price"))
        .select(F.lpad(F.col("zipcode").cast("string"), 5, "0").alias("zipcode"), "avg_price")
    )


def zipcode_price_map(listings: DataFrame, calendar: DataFrame, zipcodes=MAP_ZIPCODES) -> DataFrame:
    """Mean listing price over listing-nights for allowed zipcodes, codes as five-digit text."""
    return zipcode_price_map_from_nights(listing_nights(listings, calendar), zipcodes)


def week_start(date_col: str = "date", first_day: str = "monday"):
    """The Monday (or, with ``first_day="sunday"``, the Sunday) on or before a date.

    Plain date arithmetic (``dayofweek`` is 1 on Sunday, 2 on Monday), which
    avoids a round trip through timestamps on every calendar row.
    """
    d = F.col(date_col)
    if first_day == "sunday":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if first_day != "monday":
        raise ValueError("first_day must be 'monday' or 'sunday'")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_revenue(
    listings: DataFrame, calendar: DataFrame, week_range=WEEK_RANGE, first_day: str = "monday"
) -> DataFrame:
    """Sum of calendar prices per week over listing-nights, for weeks starting in range.

    The date bound derived from the week range is applied to the raw date, so
    it reaches the calendar scan as a pushed-down filter.  Listings enter as
    one row per id with its number of stored rows (a listing stored twice
    counts its nights twice); that table is far smaller than the calendar, so
    adaptive execution broadcasts it when its measured size allows and the
    calendar is never shuffled, and the final aggregate has one group per
    week, which partial aggregation reduces to a few rows per task.
    """
    first, last = week_range
    last_night = (dt.date.fromisoformat(last) + dt.timedelta(days=6)).isoformat()
    nights = calendar.filter(
        (F.col("date") >= F.lit(first).cast("date")) & (F.col("date") <= F.lit(last_night).cast("date"))
    )
    weeks = nights.withColumn("week_start", week_start("date", first_day)).filter(
        F.col("week_start").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )
    copies = listings.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    joined = weeks.join(copies, weeks["listing_id"] == copies["id"], "inner")
    return (
        joined.groupBy("week_start")
        .agg(F.sum(F.col("price") * F.col("copies")).alias("revenue"))
        .orderBy("week_start")
    )


def avg_price_by_bedrooms_from_nights(nights: DataFrame) -> DataFrame:
    """``avg_price_by_bedrooms`` from ``listing_nights``."""
    return (
        nights.filter(F.col("bedrooms").isNotNull() & (F.col("bedrooms") != 0))
        .groupBy("bedrooms")
        .agg(_weighted_mean_price().alias("avg_price"))
        .orderBy(F.asc_nulls_last("avg_price"), "bedrooms")
    )


def avg_price_by_bedrooms(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean listing price per bedroom count over listing-nights; missing and 0 left out."""
    return avg_price_by_bedrooms_from_nights(listing_nights(listings, calendar))


def listings_by_bedrooms_from_nights(nights: DataFrame, bedroom_range=BEDROOM_RANGE) -> DataFrame:
    """``listings_by_bedrooms`` from ``listing_nights``."""
    lo, hi = bedroom_range
    return (
        nights.filter(F.col("bedrooms").between(lo, hi))
        .groupBy("bedrooms")
        .agg(F.countDistinct("id").alias("listing_count"))
        .orderBy("bedrooms")
    )


def listings_by_bedrooms(listings: DataFrame, calendar: DataFrame, bedroom_range=BEDROOM_RANGE) -> DataFrame:
    """Distinct listings per bedroom count in range, among listings with calendar rows."""
    lo, hi = bedroom_range
    with_nights = calendar.select("listing_id").distinct()
    candidates = listings.filter(F.col("bedrooms").between(lo, hi)).select("id", "bedrooms")
    kept = candidates.join(with_nights, candidates["id"] == with_nights["listing_id"], "left_semi")
    return kept.groupBy("bedrooms").agg(F.countDistinct("id").alias("listing_count")).orderBy("bedrooms")


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.  They aggregate
# the listing-night rows directly.

LISTING_DAYS_SQL = """
SELECT l.id, l.scrape_id, l.neighbourhood, l.zipcode, l.bedrooms, l.room_type, l.price, c.date, c.available,
       c.price AS calendar_price
FROM parsed_listings l JOIN parsed_calendar c ON c.listing_id = l.id"""
AVG_PRICE_BY_ZIPCODE_SQL = f"""
SELECT zipcode, avg(price) AS avg_price FROM ({LISTING_DAYS_SQL}) WHERE zipcode IS NOT NULL GROUP BY zipcode"""
ZIPCODE_PRICE_MAP_SQL = f"""
SELECT lpad(CAST(zipcode AS VARCHAR), 5, '0') AS zipcode, avg(price) AS avg_price
FROM ({LISTING_DAYS_SQL}) WHERE zipcode BETWEEN 90101 AND 90127 GROUP BY zipcode"""
WEEKLY_REVENUE_SQL = f"""
SELECT week_start, sum(calendar_price) AS revenue
FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, calendar_price FROM ({LISTING_DAYS_SQL}))
WHERE week_start BETWEEN DATE '2016-01-13' AND DATE '2016-12-30' GROUP BY week_start"""
AVG_PRICE_BY_BEDROOMS_SQL = f"""
SELECT bedrooms, avg(price) AS avg_price FROM ({LISTING_DAYS_SQL})
WHERE bedrooms IS NOT NULL AND bedrooms <> 0 GROUP BY bedrooms"""
LISTINGS_BY_BEDROOMS_SQL = f"""
SELECT bedrooms, count(DISTINCT id) AS listing_count FROM ({LISTING_DAYS_SQL})
WHERE bedrooms BETWEEN 1 AND 6 GROUP BY bedrooms"""
