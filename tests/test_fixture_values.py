"""Operator results on the small test market, against values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import cleaning, correlation, market, neighborhoods, positioning
from lodgelens.operators.reviews import listing_rating_trend
from lodgelens.plans.enrich import enrich_listings
from lodgelens.plans.report import market_report


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_enriched_fixture_values(listings, calendar, reviews):
    got = by_id(
        enrich_listings(listings, calendar, reviews),
        "price_category", "log_price", "occupancy_rate", "summer_occupancy", "winter_occupancy",
        "monthly_revenue_potential", "review_count", "review_frequency", "neighborhood_rank", "price_vs_neighborhood",
        "price_zscore",
    )
    third, half = 100 / 3, math.sqrt(0.5)
    expected = {
        1: ("Mid-Range", math.log(81), 0.75, 0.75, None, 1800.0, 3, 1.5, 3.0, third, half),
        2: ("Budget", math.log(41), None, None, None, None, None, None, 3.0, -third, -half),
        3: ("Luxury", math.log(121), 0.25, None, 0.25, 900.0, None, None, 2.0, third, half),
        4: ("Budget", math.log(61), None, None, None, None, None, None, 2.0, -third, -half),
        5: ("Luxury", math.log(201), None, None, None, None, 1, 1.0, 1.0, third, half),
        6: ("Premium", math.log(101), None, None, None, None, None, None, 1.0, -third, -half),
    }
    assert set(got) == set(expected)
    for k, row in expected.items():
        for g, e in zip(got[k], row, strict=True):
            assert g == (approx(e) if isinstance(e, float) else e), (k, got[k])


def test_enriched_keeps_row_count_and_column_order(listings, calendar, reviews):
    out = enrich_listings(listings, calendar, reviews)
    assert out.count() == 6
    tail = out.columns[len(listings.columns):]
    assert tail == [
        "price_per_person", "price_category", "price_zscore", "log_price",
        "occupancy_rate", "avg_calendar_price", "calendar_days", "summer_occupancy", "winter_occupancy",
        "monthly_revenue_potential", "review_count", "review_frequency",
        "neighborhood_avg_price", "neighborhood_median_price", "neighborhood_price_std",
        "neighborhood_price_count", "neighborhood_listing_count", "neighborhood_rank", "price_vs_neighborhood",
    ]


def test_market_overview_raw_fixture(listings):
    row = market.market_overview(listings).collect()[0]
    assert row["total_listings"] == 6 and row["total_hosts"] == 5
    assert row["avg_price"] == approx(100.0)
    assert row["median_price"] == approx(90.0)
    assert (row["min_price"], row["max_price"]) == (40.0, 200.0)
    assert row["top_neighborhood"] == "Harbour Row"
    assert row["dominant_room_type"] == "Entire home/apt" == row["most_common_room_type"]
    assert row["avg_occupancy"] == approx(0.5)  # 1095 of 2190 nights are open
    assert row["seasonal_premium"] == 0.0


def test_market_overview_empty_input(listings):
    row = market.market_overview(listings.limit(0)).collect()[0]
    assert row["total_listings"] == 0 and row["total_hosts"] == 0
    assert row["avg_price"] is None and row["median_price"] is None
    assert row["top_neighborhood"] == "N/A" and row["dominant_room_type"] == "N/A"


def test_price_statistics_fixture(listings):
    row = market.price_statistics(listings).collect()[0]
    assert row["std"] == approx(math.sqrt(3200))
    assert [row[f"p{p}"] for p in (25, 50, 75, 90, 95)] == [approx(v) for v in (65, 90, 115, 160, 180)]
    assert row["skewness"] == approx(0.3 * 720_000 / 3200**1.5)
    assert row["kurtosis"] == approx(0.7 * 115_840_000 / 3200**2 - 6.25)


def test_top_neighborhoods_fixture(listings):
    rows = neighborhoods.top_neighborhoods(listings, 10).collect()
    assert [r["neighbourhood"] for r in rows] == ["Harbour Row", "Old Quay", "Mill Lane"]
    assert [r["avg_price"] for r in rows] == [150.0, 90.0, 60.0]
    assert [r["total_reviews"] for r in rows] == [45, 20, 40]
    assert rows[0]["price_std"] == approx(math.sqrt(5000)) and rows[0]["listing_count"] == 2
    assert [r["rank"] for r in rows] == [1.0, 2.0, 3.0]
    assert rows[0]["avg_occupancy"] is None


def test_room_type_summary_fixture(listings):
    got = {r["room_type"]: (r["count"], r["avg_price"], r["median_price"], r["avg_reviews"], r["market_share"])
           for r in market.room_type_summary(listings).collect()}
    assert got == {
        "Entire home/apt": (3, approx(400 / 3), 120.0, approx(70 / 3), approx(50.0)),
        "Private room": (2, 50.0, 50.0, 15.0, approx(100 / 3)),
        "Shared room": (1, 100.0, 100.0, 5.0, approx(100 / 6)),
    }


def test_price_factors_fixture(listings):
    rows = correlation.price_factors(listings).collect()
    assert [r["factor"] for r in rows] == ["number_of_reviews", "availability_365", "minimum_nights"]
    expected = (2400 / math.sqrt(1187.5 * 16_000), -20_440 / math.sqrt(93_257.5 * 16_000), 120 / math.sqrt(34 / 3 * 16_000))
    assert [r["correlation"] for r in rows] == [approx(e) for e in expected]


def test_competitive_position_probes(spark, listings):
    probes = spark.createDataFrame(
        [("Mill Lane", "entire HOME", 90.0), ("Nowhere", "Castle", 100.0)],
        "neighbourhood string, room_type string, price double",
    )
    rows = {r["neighbourhood"]: r for r in positioning.competitive_position(listings, probes).collect()}
    hit = rows["Mill Lane"]  # comparable prices: 40, 80, 120 and 200
    assert hit["comparable_count"] == 4
    assert hit["market_avg"] == approx(110.0) and hit["market_median"] == approx(100.0)
    assert hit["price_percentile"] == approx(50.0)
    assert hit["price_vs_average"] == approx(-200 / 11)
    assert hit["position"] == "Below Average"
    assert hit["recommendation"] == "Price is competitive within market range"
    assert hit["error"] is None
    miss = rows["Nowhere"]
    assert miss["comparable_count"] == 0 and miss["error"] == "No comparable listings found"
    assert miss["market_avg"] is None and miss["position"] is None and miss["recommendation"] is None


def test_comparables_counts(spark, listings):
    probes = spark.createDataFrame(
        [("Mill Lane", "entire HOME", 90.0)], "neighbourhood string, room_type string, price double"
    )
    row = positioning.comparables(listings, probes).collect()[0]
    assert (row["same_neighbourhood"], row["pattern_match"], row["comparable_count"]) == (2, 3, 4)


def test_estimate_revenue_fixture(listings):
    row = market.estimate_revenue(listings.filter("id = 1"), 0.7).collect()[0]
    assert row["occupancy_rate"] == approx(70.0)
    assert [row[c] for c in ("daily_revenue", "weekly_revenue", "monthly_revenue", "annual_revenue")] == [
        approx(56.0), approx(392.0), approx(1680.0), approx(20440.0)]


def test_remove_outliers_fixture(listings):
    spiked = listings.withColumn("price", F.when(F.col("id") == 1, 10000.0).otherwise(F.col("price")))
    assert cleaning.remove_outliers(spiked, n_std=2.5).count() == 6
    assert cleaning.remove_outliers(spiked, n_std=2.0).count() == 5


def test_remove_outliers_keeps_equal_prices(spark):
    same = spark.range(28).selectExpr("id", "CAST(89.99 AS DOUBLE) AS price")
    assert cleaning.remove_outliers(same).count() == 28


def test_market_report_fixture(listings, calendar, reviews):
    enriched = enrich_listings(listings, calendar, reviews)
    got = {(r["section"], r["metric"]): r["value"] for r in market_report(enriched).collect()}
    assert len(got) == 10
    assert got[("MARKET OVERVIEW", "Total Listings")] == "6"
    assert got[("MARKET OVERVIEW", "Average Price")] == "$100.00"
    assert got[("KEY INSIGHTS", "Top Neighborhood")] == "Harbour Row"
    assert got[("KEY INSIGHTS", "Avg Occupancy Rate")] == "50.0%"
    assert got[("KEY INSIGHTS", "Seasonal Premium")] == "200.0%"
    assert got[("PRICE RANGE", "Maximum")] == "$200.00"
    empty = {r["metric"]: r["value"] for r in market_report(enriched.limit(0)).collect()}
    assert empty["Average Price"] == "$nan" and empty["Avg Occupancy Rate"] == "nan%"


def test_rating_trend(spark):
    reviews = spark.createDataFrame(
        [(7, 1, "2020-01-05"), (7, 2, "2020-01-20"), (7, 2, "2020-01-20"), (7, 3, "2020-03-01"), (7, 4, None), (8, 5, "2020-01-01")],
        "listing_id bigint, id bigint, day string").selectExpr("listing_id", "id", "CAST(day AS DATE) AS date")
    scores = spark.createDataFrame([(1, 5), (2, 2), (2, 2), (3, 4), (4, 1), (5, None), (9, 3)], "review_id bigint, score bigint")
    rows = listing_rating_trend(reviews, scores).orderBy("month").collect()
    assert [(r["listing_id"], str(r["month"]), *r[2:]) for r in rows] == [
        (7, "2020-01-01", 2, 3.5, 3.5, None), (7, "2020-03-01", 1, 4.0, approx(11 / 3), 0.5)]


def test_neighborhood_rank_average_ties(spark):
    df = spark.createDataFrame(
        [(1, "a", 3.0), (2, "b", 3.0), (3, "c", 1.0), (4, "d", None)], "id bigint, neighbourhood string, price double"
    )
    got = {r["neighbourhood"]: r["neighborhood_rank"] for r in neighborhoods.neighborhood_rank(df).collect()}
    assert got == {"a": 1.5, "b": 1.5, "c": 3.0, "d": None}


def test_log_price_and_per_person_are_consistent(listings):
    from lodgelens.operators import price

    rows = price.log_price(price.price_per_person(listings)).collect()
    for r in rows:
        assert r["price_per_person"] == r["price"] / 2
        assert r["log_price"] == approx(math.log1p(r["price"]))


def test_estimate_revenue_with_column_rate(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 100.0, 0.5), (2, 80.0, None)], "id bigint, price double, occupancy_rate double")
    rows = {r["id"]: r for r in market.estimate_revenue(df, F.col("occupancy_rate")).collect()}
    assert rows[1]["daily_revenue"] == 50.0 and rows[1]["occupancy_rate"] == 50.0
    assert rows[2]["annual_revenue"] is None
