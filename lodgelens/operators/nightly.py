"""Advice on the price of each open night against what comparable listings ask for that night."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.positioning import _ADVICE_SQL, recommendation_column
from lodgelens.operators.spatial import newest_rows


def open_nights(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """One price per listing and open night, with the listing's neighbourhood and room type.

    Several units or repeated rows give their mean.  It is taken from a decimal
    sum, which does not depend on the order or the repetition of rows.
    """
    prices = calendar.filter("available and price is not null").groupBy("listing_id", "date").agg(
        (F.sum(F.col("price").cast("decimal(24,6)")).cast("double") / F.count("*")).alias("price"))
    places = newest_rows(listings, "neighbourhood", "room_type").withColumnRenamed("id", "listing_id")
    return prices.join(places, "listing_id")


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    """The values as numbers from 0; -1 for NULL."""
    return pc.fill_null(pc.index_in(values, values.unique().drop_null()), -1).to_numpy()


def _median_of_both(shared: np.ndarray, local: np.ndarray) -> float:
    """Median of two sorted arrays together; only the part of ``shared`` that can hold it is looked at."""
    n, m = len(shared) + len(local), len(local)
    low, high = (n - 1) // 2, n // 2
    first = max(low - m, 0)
    near = np.sort(np.concatenate([shared[first:high + 1], local]), kind="stable")
    below, above = near[low - first], near[high - first]
    return below + (above - below) * 0.5 if high > low else below


def _compare_night(night: pa.Table) -> pa.Table:
    """The listings open on one date, with the number and the median price of each one's comparables."""
    night = night.sort_by("price")
    price, place, kind = night["price"].to_numpy(), _codes(night["neighbourhood"]), _codes(night["room_type"])
    count, median = np.ones(len(price), "int64"), price.copy()
    of_kind = {k: price[kind == k] for k in np.unique(kind)} | {-1: price[:0]}
    by_place = np.argsort(place, kind="stable")
    for rows in np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1):
        for k in np.unique(kind[rows]):
            mine = rows[kind[rows] == k]
            others = rows[kind[rows] != k] if k >= 0 else rows
            local = price[others] if place[rows[0]] >= 0 else price[:0]
            if len(of_kind[k]) + len(local):
                count[mine], median[mine] = len(of_kind[k]) + len(local), _median_of_both(of_kind[k], local)
    return night.select(["listing_id", "date", "price"]).append_column("comparable_count", pa.array(count)).append_column(
        "market_median", pa.array(median))


def nightly_price_advice(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per listing and open night: its price, the comparables' count and median price, and advice.

    Comparables are the listings open on that date in the same neighbourhood
    or with the same room type, the listing itself included.  Each date is a
    market of its own with one price per listing, so dates are compared side by
    side, and the median is found once for all that share neighbourhood and
    room type.  A listing with neither is compared with itself only.
    """
    nights = open_nights(listings, calendar).select("listing_id", "date", "price", "neighbourhood", "room_type")
    compared = nights.groupBy("date").applyInArrow(
        _compare_night, "listing_id bigint, date date, price double, comparable_count bigint, market_median double")
    return compared.withColumn("recommendation", recommendation_column(F.col("price"), F.col("market_median")))


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operator.  It pairs all
# listings that are open on a date.

NIGHTLY_PRICE_ADVICE_SQL = f"""
, places AS (
    SELECT id, neighbourhood, room_type FROM clean_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) = 1
), nights AS (
    SELECT c.listing_id, c.date, p.neighbourhood, p.room_type, sum(c.price::DECIMAL(24, 6))::DOUBLE / count(*) AS price
    FROM parsed_calendar c JOIN places p ON p.id = c.listing_id
    WHERE c.available AND c.price IS NOT NULL GROUP BY c.listing_id, c.date, p.neighbourhood, p.room_type
), compared AS (
    SELECT a.listing_id, a.date, a.price, count(*) AS comparable_count, quantile_cont(b.price, 0.5) AS market_median
    FROM nights a JOIN nights b ON a.date = b.date
     AND (a.listing_id = b.listing_id OR coalesce(a.neighbourhood = b.neighbourhood, false) OR coalesce(a.room_type = b.room_type, false))
    GROUP BY a.listing_id, a.date, a.price
)
SELECT *, {_ADVICE_SQL.format(p='price', m='market_median')} AS recommendation FROM compared"""
