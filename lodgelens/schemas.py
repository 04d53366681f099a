"""Declared schemas of the three raw tables and of their parsed forms.

Raw tables keep money and flags as text, as scraped.  Readers apply these
schemas instead of inferring types, so a column that changes type upstream
fails loudly rather than silently shifting every later result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _DT, _B = T.LongType(), T.DoubleType(), T.StringType(), T.DateType(), T.BooleanType()

#: Listings as scraped: one row per listing per scrape; price is money text.
LISTINGS_RAW = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("listing_url", _S),
        T.StructField("scrape_id", _L),
        T.StructField("last_scraped", _DT),
        T.StructField("name", _S),
        T.StructField("description", _S),
        T.StructField("host_id", _L),
        T.StructField("host_name", _S),
        T.StructField("host_since", _DT),
        T.StructField("host_is_superhost", _S),
        T.StructField("neighbourhood", _S),
        T.StructField("neighbourhood_group_cleansed", _S),
        T.StructField("city", _S),
        T.StructField("zipcode", _L),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("property_type", _S),
        T.StructField("room_type", _S),
        T.StructField("accommodates", _L),
        T.StructField("bathrooms", _D),
        T.StructField("bedrooms", _L),
        T.StructField("beds", _L),
        T.StructField("amenities", _S),
        T.StructField("price", _S),
        T.StructField("cleaning_fee", _S),
        T.StructField("minimum_nights", _L),
        T.StructField("maximum_nights", _L),
        T.StructField("availability_365", _L),
        T.StructField("number_of_reviews", _L),
        T.StructField("review_scores_rating", _L),
        T.StructField("instant_bookable", _S),
        T.StructField("cancellation_policy", _S),
    ]
)

#: Listings after parsing: price becomes a double, everything else unchanged.
LISTINGS = T.StructType([T.StructField(f.name, _D if f.name == "price" else f.dataType) for f in LISTINGS_RAW.fields])

#: Calendar as scraped: availability flag and price are text.
CALENDAR_RAW = T.StructType(
    [
        T.StructField("listing_id", _L),
        T.StructField("date", _DT),
        T.StructField("available", _S),
        T.StructField("price", _S),
    ]
)

#: Calendar after parsing.
CALENDAR = T.StructType(
    [
        T.StructField("listing_id", _L),
        T.StructField("date", _DT),
        T.StructField("available", _B),
        T.StructField("price", _D),
    ]
)

#: Reviews: nothing needs parsing; comments stay exactly as written.
REVIEWS = T.StructType(
    [
        T.StructField("listing_id", _L),
        T.StructField("id", _L),
        T.StructField("date", _DT),
        T.StructField("reviewer_id", _L),
        T.StructField("reviewer_name", _S),
        T.StructField("comments", _S),
    ]
)

#: Guests' scores of their reviewed stays.
REVIEW_SCORES = T.StructType([T.StructField("review_id", _L), T.StructField("score", _L)])

#: Columns every listings job needs; ingest refuses listings without them.
REQUIRED_LISTING_COLUMNS = ("id", "name", "host_id", "neighbourhood", "latitude", "longitude", "room_type", "price")

#: Listing columns never used as correlation features (identifiers and coordinates).
NON_FEATURE_COLUMNS = ("id", "host_id", "latitude", "longitude")
