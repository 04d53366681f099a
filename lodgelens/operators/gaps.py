"""Open nights that nobody can book, because the gap is shorter than the minimum stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stranded_nights(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of open nights between two closed nights that are shorter than the listing's minimum stay.

    The minimum stay comes from the listing's newest scrape.  A night with
    several calendar rows is open if any of them is; its price is the mean of
    the open rows' prices.  Runs that touch a date without rows are no gaps.
    The calendar is first reduced to one row per listing and night, so a
    listing with many units orders no more nights than any other.
    """
    is_open = F.coalesce(F.col("available"), F.lit(False))
    nights = (
        calendar.filter(F.col("date").isNotNull())
        .groupBy("listing_id", "date")
        .agg(F.max(is_open).alias("open"), F.avg(F.when(is_open, F.col("price"))).alias("price"))
    )
    in_order = Window.partitionBy("listing_id").orderBy("date")

    def closed_beside(step: int):
        """Whether the night ``step`` days away has rows and is closed."""
        beside = F.lag(F.struct("date", "open"), -step).over(in_order)
        return (beside["date"] == F.date_add("date", step)) & ~beside["open"]

    runs = (
        nights.withColumn("after_closed", closed_beside(-1))
        .withColumn("before_closed", closed_beside(1))
        .filter("open")
        .withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
        .groupBy("listing_id", "run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count(F.lit(1)).alias("nights"),
            F.sum("price").alias("revenue_at_stake"),
            F.max("after_closed").alias("after_closed"),
            F.max("before_closed").alias("before_closed"),
        )
        .filter("after_closed AND before_closed")
    )
    newest = F.max_by("minimum_nights", F.struct("last_scraped", "scrape_id"))
    stays = listings.groupBy(F.col("id").alias("listing_id")).agg(newest.alias("minimum_nights"))
    return (
        runs.join(stays, "listing_id")
        .filter("nights < minimum_nights")
        .select("listing_id", "gap_start", "gap_end", "nights", "minimum_nights", "revenue_at_stake")
    )


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite: the dates between two successive closed nights form
# a gap when every one of them has rows.

STRANDED_NIGHTS_SQL = """
SELECT g.listing_id, min(n.date) AS gap_start, max(n.date) AS gap_end, count(*) AS nights, l.minimum_nights,
       sum(n.price) AS revenue_at_stake
FROM (
    SELECT listing_id, date AS closed, lead(date) OVER (PARTITION BY listing_id ORDER BY date) AS next_closed
    FROM (SELECT listing_id, date FROM parsed_calendar GROUP BY ALL HAVING NOT coalesce(bool_or(available), false))
) g
JOIN (
    SELECT listing_id, date, avg(price) AS price FROM parsed_calendar WHERE available GROUP BY ALL
) n ON n.listing_id = g.listing_id AND n.date > g.closed AND n.date < g.next_closed
JOIN (
    SELECT id, minimum_nights FROM parsed_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, scrape_id DESC NULLS LAST) = 1
) l ON l.id = g.listing_id
GROUP BY g.listing_id, g.closed, g.next_closed, l.minimum_nights
HAVING count(*) = g.next_closed - g.closed - 1 AND count(*) < l.minimum_nights"""
