"""What booked nights earn, although the calendar shows prices for open nights only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nearest(before: Column, after: Column) -> Column:
    """Price of the nearer of two ``(date, price)`` structs to the row's date; their mean when equally near."""
    back, ahead = F.datediff("date", before["date"]), F.datediff(after["date"], F.col("date"))
    return (
        F.when(after.isNull() | (back < ahead), before["price"]).when(before.isNull() | (ahead < back), after["price"])
        .otherwise((before["price"] + after["price"]) / 2)
    )


def booked_price_estimate(calendar: DataFrame) -> DataFrame:
    """Per listing: booked nights, what they likely earn, and how far such estimates miss.

    A booked night without a price takes that of the nearest open night on the
    same weekday.  ``estimate_error`` hides each open night in turn and
    compares its price with the estimate.  Rows are first summed per listing
    and night, so that a listing with many units is not gathered in one task.
    """
    booked = ~F.col("available")
    nights = calendar.groupBy("listing_id", "date").agg(
        F.avg(F.when(F.col("available"), F.col("price"))).alias("open_price"),
        F.count(F.when(booked, 1)).alias("booked"), F.count(F.when(booked, F.col("price"))).alias("shown"),
        F.sum(F.when(booked, F.col("price"))).alias("shown_revenue"))
    weekday = Window.partitionBy("listing_id", F.dayofweek("date")).orderBy("date")
    past, coming = weekday.rowsBetween(Window.unboundedPreceding, -1), weekday.rowsBetween(1, Window.unboundedFollowing)
    night = F.when(F.col("open_price").isNotNull(), F.struct("date", F.col("open_price").alias("price")))
    others = nights.withColumn("_before", F.last(night, ignorenulls=True).over(past)).withColumn(
        "_after", F.first(night, ignorenulls=True).over(coming))
    guess = _nearest(F.col("_before"), F.col("_after"))
    hidden = others.withColumn("_guess", guess).withColumn("_price", F.coalesce("open_price", "_guess"))
    missing = F.col("booked") - F.col("shown")
    estimated = F.col("shown") + F.when(F.col("_price").isNotNull(), missing).otherwise(0)
    revenue = F.when(estimated > 0, F.coalesce("shown_revenue", F.lit(0.0)) + F.coalesce(F.col("_price") * missing, F.lit(0.0)))
    totals = hidden.groupBy("listing_id").agg(
        F.sum("booked").alias("booked_nights"), F.sum(estimated).alias("estimated_nights"), F.sum(revenue).alias("booked_revenue"),
        F.avg(F.abs(F.col("open_price") - F.col("_guess"))).alias("estimate_error"))
    return totals.filter("booked_nights > 0").select(
        "listing_id", "booked_nights", "estimated_nights",
        F.try_divide("booked_revenue", "estimated_nights").alias("avg_booked_price"), "booked_revenue", "estimate_error")


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operator.  It compares every
# night with all open nights of the listing.

BOOKED_PRICE_ESTIMATE_SQL = """
, open AS (
    SELECT listing_id, date, avg(price) AS price FROM parsed_calendar WHERE available AND price IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT listing_id, date, false AS hidden FROM parsed_calendar WHERE NOT available GROUP BY ALL
    UNION ALL SELECT listing_id, date, true FROM open
), near AS (
    SELECT w.*, o.price, abs(o.date - w.date) AS days FROM wanted w JOIN open o
    ON o.listing_id = w.listing_id AND dayofweek(o.date) = dayofweek(w.date) AND NOT (w.hidden AND o.date = w.date)
    QUALIFY days = min(days) OVER (PARTITION BY w.listing_id, w.date, w.hidden)
), guesses AS (SELECT listing_id, date, hidden, avg(price) AS guess FROM near GROUP BY ALL),
booked AS (
    SELECT c.listing_id, count(*) AS nights, count(coalesce(c.price, g.guess)) AS estimated, avg(coalesce(c.price, g.guess)) AS mean,
           sum(coalesce(c.price, g.guess)) AS revenue
    FROM parsed_calendar c LEFT JOIN guesses g ON g.listing_id = c.listing_id AND g.date = c.date AND NOT g.hidden
    WHERE NOT c.available GROUP BY ALL
), errors AS (
    SELECT o.listing_id, avg(abs(o.price - g.guess)) AS error FROM open o JOIN guesses g
    ON g.listing_id = o.listing_id AND g.date = o.date AND g.hidden GROUP BY ALL
)
SELECT b.listing_id, b.nights AS booked_nights, b.estimated AS estimated_nights, b.mean AS avg_booked_price, b.revenue AS booked_revenue,
       e.error AS estimate_error
FROM booked b LEFT JOIN errors e ON e.listing_id = b.listing_id"""
