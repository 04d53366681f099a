"""What amenities are worth: listings with and without each one, compared within like groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An item of a list such as ``{TV,"Washer, dryer"}``: quoted text, or text up to the next comma.
ITEM = r'"[^"]*"|[^,]+'


def amenity_items(column: str = "amenities"):
    """Distinct items of a brace-delimited list; none for NULL or ``{}``."""
    inner = F.regexp_replace(F.col(column), r"^\{|\}$", "")
    items = F.regexp_extract_all(inner, F.lit(ITEM), F.lit(0))
    return F.array_distinct(F.transform(items, lambda item: F.regexp_replace(item, '^"|"$', "")))


def amenity_price_premium(listings: DataFrame) -> DataFrame:
    """Per amenity: rows with it, their mean price, and its premium within neighbourhood and room type.

    Only groups that hold rows both with and without the amenity are compared,
    each weighted by its rows with the amenity (``matched_count``).  Listings
    are reduced to sums per amenity and group before they meet the group totals.
    """
    group = ["neighbourhood", "room_type"]
    totals = listings.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"))
    having = (
        listings.select(*group, "price", F.explode(amenity_items()).alias("amenity"))
        .groupBy("amenity", *group)
        .agg(F.count(F.lit(1)).alias("n_with"), F.sum("price").alias("s_with"))
    )
    return premium_within_groups(having, totals, "amenity")


def premium_within_groups(having: DataFrame, totals: DataFrame, offer: str) -> DataFrame:
    """Rows, mean price and premium of each ``offer``, from sums per offer and group and over all rows of a group.

    ``having`` has ``n_with`` and ``s_with``, ``totals`` has ``n`` and ``s``.
    """
    same_group = [having[c].eqNullSafe(totals[c]) for c in ("neighbourhood", "room_type")]
    joined = having.join(totals, same_group).select(offer, "n_with", "s_with", "n", "s")
    matched = F.col("n") > F.col("n_with")
    difference = F.col("s_with") / F.col("n_with") - F.try_divide(F.col("s") - F.col("s_with"), F.col("n") - F.col("n_with"))
    matched_count = F.coalesce(F.sum(F.when(matched, F.col("n_with"))), F.lit(0))
    return joined.groupBy(offer).agg(
        F.sum("n_with").alias("listing_count"),
        (F.sum("s_with") / F.sum("n_with")).alias("avg_price"),
        matched_count.alias("matched_count"),
        F.try_divide(F.sum(F.when(matched, difference * F.col("n_with"))), matched_count).alias("price_premium"),
    )


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite: every row with an amenity looks up its group's rows.

AMENITY_PRICE_PREMIUM_SQL = """
SELECT amenity, count(*) AS listing_count, avg(price) AS avg_price,
       count(without_price) AS matched_count, avg(with_price - without_price) AS price_premium
FROM (
    SELECT a.amenity, a.price, avg(a.price) OVER (PARTITION BY a.amenity, a.neighbourhood, a.room_type) AS with_price,
           (SELECT avg(o.price) FROM clean_listings o
            WHERE o.neighbourhood = a.neighbourhood AND o.room_type = a.room_type
              AND NOT coalesce(list_contains(list_transform(
                  regexp_extract_all(trim(o.amenities, '{}'), '"[^"]*"|[^,]+'), lambda x: trim(x, '"')), a.amenity), false)
           ) AS without_price
    FROM (
        SELECT neighbourhood, room_type, price, unnest(list_distinct(list_transform(
            regexp_extract_all(trim(amenities, '{}'), '"[^"]*"|[^,]+'), lambda x: trim(x, '"')))) AS amenity
        FROM clean_listings
    ) a
)
GROUP BY amenity"""
