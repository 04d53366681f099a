"""Newest scrape per listing.

Scrapes are reduced with ``max_by`` ordered by ``(last_scraped, scrape_id)``.
That is an ordinary hash aggregate with partial aggregation, so the result
does not depend on input order or batching, and merging a batch twice gives
the same table: a row never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_scrapes(listings: DataFrame, key: str = "id") -> DataFrame:
    """One row per listing id: the one with the latest ``last_scraped``, then largest ``scrape_id``."""
    others = [c for c in listings.columns if c != key]
    newest = F.max_by(F.struct(*others), F.struct("last_scraped", "scrape_id"))
    return (
        listings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest.alias("row"))
        .select(key, *[F.col("row")[c].alias(c) for c in others])
    )


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operator.

LATEST_SCRAPES_SQL = """
SELECT * FROM parsed_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) = 1"""


def price_changes(listings: DataFrame) -> DataFrame:
    """Per listing scraped more than once: first and latest price and the change between them.

    Scrapes are ordered by ``(last_scraped, scrape_id)``; exact repeats of a
    scrape count once.  One hash aggregate per id with ``min_by``/``max_by``,
    so a listing scraped many times stays one partial row per task.
    """
    order = F.struct("last_scraped", "scrape_id")
    per_id = (
        listings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.countDistinct("scrape_id").alias("scrapes"),
            F.min_by("price", order).alias("first_price"),
            F.max_by("price", order).alias("last_price"),
        )
        .filter(F.col("scrapes") >= 2)
    )
    change = F.col("last_price") - F.col("first_price")
    return per_id.select(
        "id",
        "scrapes",
        "first_price",
        "last_price",
        change.alias("price_change"),
        F.when(F.col("first_price") != 0, F.try_divide(change, F.col("first_price")) * F.lit(100.0)).alias(
            "price_change_pct"
        ),
    )


PRICE_CHANGES_SQL = """
SELECT f.id, f.scrapes, f.price AS first_price, l.price AS last_price, l.price - f.price AS price_change,
       CASE WHEN f.price <> 0 THEN (l.price - f.price) / f.price * 100 END AS price_change_pct
FROM (SELECT id, price, count(*) OVER (PARTITION BY id) AS scrapes,
             row_number() OVER (PARTITION BY id ORDER BY last_scraped, scrape_id) AS a
      FROM (SELECT DISTINCT id, scrape_id, last_scraped, price FROM parsed_listings WHERE id IS NOT NULL)) f
JOIN (SELECT id, price,
             row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) AS z
      FROM (SELECT DISTINCT id, scrape_id, last_scraped, price FROM parsed_listings WHERE id IS NOT NULL)) l
  ON f.id = l.id AND f.a = 1 AND l.z = 1
WHERE f.scrapes >= 2"""
