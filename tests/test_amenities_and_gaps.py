"""Hand-worked values for amenity premiums and stranded nights."""

from __future__ import annotations

import datetime as dt

from lodgelens.operators.amenities import amenity_price_premium
from lodgelens.operators.gaps import stranded_nights


def test_amenities_are_compared_within_like_groups(spark):
    rows = [
        ("Mill Lane", "Private room", 100.0, '{TV,"Washer, dryer"}'),
        ("Mill Lane", "Private room", 60.0, "{TV,TV}"),
        ("Mill Lane", "Private room", 50.0, "{}"),
        ("Old Quay", "Private room", 80.0, "{Pool,TV}"),
        ("Old Quay", "Shared room", 10.0, None),
    ]
    listings = spark.createDataFrame(rows, "neighbourhood string, room_type string, price double, amenities string")
    got = {r["amenity"]: tuple(r)[1:] for r in amenity_price_premium(listings).collect()}
    assert got == {
        "TV": (3, 80.0, 2, 30.0),
        "Washer, dryer": (1, 100.0, 1, 45.0),
        "Pool": (1, 80.0, 0, None),
    }
    assert amenity_price_premium(listings.limit(0)).count() == 0


def _night(listing: int, day: int, available: bool | None, price: float | None = None):
    return listing, dt.date(2023, 5, day), available, price


def test_only_enclosed_gaps_below_the_minimum_stay_are_stranded(spark):
    listings = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), 1, 9), (1, dt.date(2023, 2, 1), 2, 3), (2, dt.date(2023, 1, 1), 1, 2), (4, None, None, None)],
        "id bigint, last_scraped date, scrape_id bigint, minimum_nights bigint")
    nights = [
        # Two nights between closed ones; one unit of the second night is taken.
        _night(1, 1, False), _night(1, 2, True, 50.0), _night(1, 3, True, 60.0), _night(1, 3, False, 99.0), _night(1, 4, None),
        # Long enough for the minimum stay of the newest scrape.
        _night(1, 5, True), _night(1, 6, True), _night(1, 7, True), _night(1, 8, False),
        # No price at all, then a run at the end of the calendar.
        _night(1, 9, True), _night(1, 10, False), _night(1, 11, True),
        # A date without rows beside the run.
        _night(2, 1, False), _night(2, 3, True), _night(2, 4, False),
        # A listing that is not known, and one without a minimum stay.
        _night(3, 1, False), _night(3, 2, True), _night(3, 3, False), _night(4, 1, False), _night(4, 2, True), _night(4, 3, False),
    ]
    calendar = spark.createDataFrame(nights, "listing_id bigint, date date, available boolean, price double")
    expected = [
        (1, dt.date(2023, 5, 2), dt.date(2023, 5, 3), 2, 3, 110.0),
        (1, dt.date(2023, 5, 9), dt.date(2023, 5, 9), 1, 3, None),
    ]
    assert [tuple(r) for r in stranded_nights(listings, calendar).orderBy("gap_start").collect()] == expected
    assert [tuple(r) for r in stranded_nights(listings, calendar.union(calendar)).orderBy("gap_start").collect()] == expected
