"""Vetting of raw tables: every row ends in one part, with the rules it breaks."""

from __future__ import annotations

import datetime as dt

from lodgelens.plans.vetting import vet_market_data

DAY = dt.date(2023, 5, 1)


def test_rows_are_split_and_counted(spark, scratch):
    # Deliberately broken values, made up for the test.
    listings = spark.createDataFrame(
        [(1, "$1,200.00"), (1, "$1,200.00"), (2, None), (2, None), (3, "call us"), (4, "$0.00"), (5, "12d"), (6, "")], "id bigint, price string")
    calendar = spark.createDataFrame(
        [(1, DAY, "t", "$10"), (1, DAY, "t", "$10"), (2, DAY, "f", None), (9, DAY, "x", "free"), (None, DAY, None, "$"), (3, DAY, "t", "NaN")],
        "listing_id bigint, date date, available string, price string")
    reviews = spark.createDataFrame([(1, 7, DAY), (1, 7, DAY), (1, 7, DAY), (9, 8, None)], "listing_id bigint, id bigint, date date")
    got = {(r["table_name"], r["rule"]): (r["rows_checked"], r["rows_failed"]) for r in vet_market_data(listings, calendar, reviews, scratch).collect()}
    assert got == {
        ("listings", "repeated"): (8, 2), ("listings", "unpriced"): (8, 6), ("listings", "any"): (8, 7),
        ("calendar", "unknown_listing"): (6, 2), ("calendar", "unknown_availability"): (6, 2),
        ("calendar", "unreadable_price"): (6, 2), ("calendar", "any"): (6, 3),
        ("reviews", "repeated"): (4, 2), ("reviews", "unknown_listing"): (4, 1), ("reviews", "undated"): (4, 1), ("reviews", "any"): (4, 3),
    }
    stored = spark.read.parquet(f"{scratch}/vetted_listings")
    assert [r["price"] for r in stored.filter("status = 'accepted'").collect()] == ["$1,200.00"]
    assert sorted(r["price"] or "" for r in stored.collect()) == sorted(r["price"] or "" for r in listings.collect())
    empty = vet_market_data(listings.limit(0), calendar.limit(0), reviews.limit(0), scratch)
    assert {r["rows_checked"] for r in empty.collect()} == {0}
