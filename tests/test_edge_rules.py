"""Edge cases where the obvious Spark call would give a different answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_flag, parse_money
from lodgelens.operators import charts, cleaning, correlation, market, neighborhoods, occupancy, positioning, price
from lodgelens.operators import reviews as review_ops


def test_money_text(spark):
    df = spark.createDataFrame([("$1,250.00",), ("$",), (None,), ("12",)], "p string")
    assert [r[0] for r in df.select(parse_money("p")).collect()] == [1250.0, 0.0, None, 12.0]


def test_money_junk_raises(spark):
    df = spark.createDataFrame([("abc",)], "p string")
    with pytest.raises(PySparkException):
        df.select(parse_money("p")).collect()


def test_money_round_trip(spark):
    values = [0.0, 1.5, 999.99, 1234.5, 1000000.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    text = df.select(F.concat(F.lit("$"), F.format_number("x", 2)).alias("t"))
    assert [r[0] for r in text.select(parse_money("t")).collect()] == values


def test_flags_and_occupancy(spark):
    cal = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), f) for d, f in zip(range(1, 6), ["t", "x", "f", "f", None])],
        "listing_id bigint, date date, available string",
    ).select("listing_id", "date", parse_flag("available").alias("available"), F.lit(None).cast("double").alias("price"))
    assert [r["available"] for r in cal.orderBy("date").collect()] == [True, None, False, False, None]
    row = occupancy.listing_occupancy(cal).collect()[0]
    assert row["occupancy_rate"] == pytest.approx(2 / 3)
    assert row["calendar_days"] == 5 and row["avg_calendar_price"] is None


def test_price_filter_drops_nan_zero_negative(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 0.0), (3, -5.0), (4, None), (5, 10.0)], "id bigint, price double")
    assert [r["id"] for r in cleaning.filter_valid_price(df).collect()] == [5]


def test_null_group_key_dropped_and_null_sum_is_zero(spark):
    df = spark.createDataFrame(
        [(1, None, 10.0, None, 5), (2, "a", 20.0, None, 6), (3, "a", 30.0, None, 7)],
        "id bigint, neighbourhood string, price double, number_of_reviews bigint, availability_365 bigint",
    )
    rows = neighborhoods.neighborhood_summary(df).collect()
    assert [r["neighbourhood"] for r in rows] == ["a"]
    assert rows[0]["total_reviews"] == 0 and rows[0]["listing_count"] == 2


def test_constant_prices(spark):
    df = spark.createDataFrame(
        [(i, "n", 50.0, 10) for i in range(5)], "id bigint, neighbourhood string, price double, availability_365 bigint"
    )
    stats = market.price_statistics(df).collect()[0]
    assert stats["skewness"] == 0.0 and stats["kurtosis"] == 0.0
    assert {r["price_zscore"] for r in price.price_zscore(df).collect()} == {0.0}
    assert {r["price_zscore"] for r in price.price_zscore_global(df).collect()} == {None}
    corr = correlation.correlation_matrix(df, ["price", "availability_365"]).collect()
    assert all(r["corr"] is None for r in corr) and len(corr) == 4
    hist = charts.price_histogram(df).collect()
    assert len(hist) == 50 and sum(r["count"] for r in hist) == 5
    assert [r["count"] for r in hist if r["count"]] == [5]
    assert hist[0]["bin_start"] == 49.5 and hist[-1]["bin_end"] == pytest.approx(50.5)
    assert charts.density_curve(df).count() == 0


def test_short_inputs_give_null_moments(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 40.0)], "id bigint, price double")
    row = market.price_statistics(df).collect()[0]
    assert row["skewness"] is not None and row["kurtosis"] is None
    assert market.price_statistics(df.limit(2)).collect()[0]["skewness"] is None


def test_review_dates_all_null(spark):
    df = spark.createDataFrame([(1, 10, None), (1, 11, None)], "listing_id bigint, id bigint, date date")
    row = review_ops.review_activity(df).collect()[0]
    assert row["review_count"] == 2 and row["months_active"] is None and row["review_frequency"] is None


def test_months_active_clipped_to_one(spark):
    df = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 1)), (1, 11, dt.date(2024, 1, 11)), (2, 12, dt.date(2024, 1, 1)),
         (2, 13, dt.date(2024, 4, 10))],
        "listing_id bigint, id bigint, date date",
    )
    got = {r["listing_id"]: (r["months_active"], r["review_frequency"]) for r in review_ops.review_activity(df).collect()}
    assert got[1] == (1.0, 2.0)
    assert got[2] == (pytest.approx(100 / 30), pytest.approx(2 / (100 / 30)))


def test_percentile_of_score_probe(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([85.0, 150.0, 200.0, 300.0])], "id bigint, price double")
    got = {r["price"]: r["price_percentile"] for r in positioning.percentile_of_score(df).collect()}
    assert got[150.0] == 50.0 and got[85.0] == 25.0 and got[300.0] == 100.0


def test_percentile_ties(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([1.0, 2.0, 2.0, 3.0])], "id bigint, price double")
    got = {r["price"]: r["price_percentile"] for r in positioning.percentile_of_score(df).collect()}
    # lt = 1, le = 3 for the tied value: (1 + 3 + 1) * 50 / 4
    assert got[2.0] == 62.5


def test_recommendation_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 125.0), (3, 10.0), (4, 500.0)], "id bigint, price double")
    got = {r["id"]: r["recommendation"] for r in positioning.price_recommendation(df).collect()}
    assert got[3] == "Consider increasing price. You're 20%+ below median ($112)"
    assert got[4] == "Price is premium. Ensure quality justifies $388 above median"
    assert got[1] == "Price is competitive within market range"


def test_position_labels(spark):
    df = spark.createDataFrame([(float(p),) for p in (0, 25, 25.5, 50, 75, 75.1, 100)], "p double")
    labels = [r[0] for r in df.select(positioning.position_label_column(F.col("p"))).collect()]
    assert labels == [
        "Budget (Bottom 25%)", "Budget (Bottom 25%)", "Below Average", "Below Average", "Above Average",
        "Premium (Top 25%)", "Premium (Top 25%)",
    ]


def test_room_type_mapping_is_exact(spark):
    df = spark.createDataFrame(
        [("Entire home/apt",), ("entire home/apt",), ("Private room ",), ("Hotel room",), (None,)], "room_type string"
    )
    got = [r[0] for r in cleaning.standardize_room_type(df).collect()]
    assert got == ["Entire Home", "entire home/apt", "Private room ", "Hotel Room", None]


def test_fill_numeric_zero_keeps_text_and_blank(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan"), "", None)], "id bigint, zipcode bigint, bathrooms double, host_name string, x boolean"
    )
    row = cleaning.fill_text_defaults(cleaning.fill_numeric_zero(df)).collect()[0]
    assert (row["id"], row["zipcode"], row["bathrooms"], row["host_name"], row["x"]) == (0, 0, 0.0, "", None)


def test_seasonal_variation_rule(spark):
    df = spark.createDataFrame(
        [("a", 0.5, 0.25), ("b", None, 0.5), ("c", 0.5, None), ("d", 0.5, 0.0)],
        "neighbourhood string, summer_occupancy double, winter_occupancy double",
    )
    got = {r["neighbourhood"]: r["seasonal_variation"] for r in neighborhoods.neighborhood_seasonality(df).collect()}
    assert got == {"a": 100.0, "b": None, "c": 0.0, "d": 0.0}


def test_histogram_edges_match_definition(spark):
    values = [0.0, 0.1, 0.2, 0.30000000000000004, 0.7, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = charts.histogram(df, "x", 10).collect()
    lo, w = 0.0, 0.1
    for v in values:
        i = next(k for k in range(10) if lo + k * w <= v < lo + (k + 1) * w) if v < 1.0 else 9
        assert rows[i]["count"] >= 1
    assert sum(r["count"] for r in rows) == len(values)


def test_market_share_sums_to_100(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "room_type string")
    rows = market.market_share(df).collect()
    assert sum(r["market_share"] for r in rows) == pytest.approx(100.0)
    assert {r["room_type"]: r["count"] for r in rows} == {"a": 2, "b": 1}


def test_regex_room_type_patterns(spark):
    rows = [(1, "n1", "Entire home/apt", 100.0), (2, "n2", "Private Room", 50.0), (3, "n3", None, 70.0)]
    df = spark.createDataFrame(rows, "id bigint, neighbourhood string, room_type string, price double")
    probes = spark.createDataFrame(
        [("n9", "ENTIRE", 90.0), ("n9", "room$", 10.0), ("n3", "x", 5.0), ("n9", None, 1.0)],
        "neighbourhood string, room_type string, price double",
    )
    got = {r["room_type"]: r for r in positioning.competitive_position(df, probes).collect()}
    assert got["ENTIRE"]["comparable_count"] == 1 and got["ENTIRE"]["price_percentile"] == 0.0
    assert got["room$"]["comparable_count"] == 1 and got["room$"]["market_median"] == 50.0
    assert got["x"]["comparable_count"] == 1 and got["x"]["market_avg"] == 70.0
    assert got[None]["comparable_count"] == 0 and got[None]["error"] == "No comparable listings found"


def test_week_start_monday_and_sunday(spark):
    from lodgelens.operators.workbook import week_start

    days = [dt.date(2016, 1, d) for d in range(3, 11)]  # Sunday 3 January to Sunday 10 January
    df = spark.createDataFrame([(d,) for d in days], "date date")
    rows = df.select("date", week_start().alias("mon"), week_start("date", "sunday").alias("sun")).collect()
    for r in rows:
        assert r["mon"].weekday() == 0 and 0 <= (r["date"] - r["mon"]).days < 7
        assert r["sun"].weekday() == 6 and 0 <= (r["date"] - r["sun"]).days < 7


def test_percentile_ranks_across_many_partitions(spark):
    import random

    rng = random.Random(3)
    prices = [float(rng.randint(1, 60)) for _ in range(400)] + [None, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "id bigint, price double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = positioning.percentile_of_score(df).collect()
    finally:
        spark.conf.set(key, old)
    values = [p for p in prices if p is not None]
    for r in rows:
        if r["price"] is None:
            assert r["price_percentile"] is None
            continue
        lt = sum(v < r["price"] for v in values)
        le = sum(v <= r["price"] for v in values)
        assert r["price_percentile"] == pytest.approx((lt + le + (1 if le > lt else 0)) * 50 / len(values))


@pytest.mark.parametrize("buckets", [1, 3, 1024])
def test_competitive_position_matches_brute_force(spark, monkeypatch, buckets):
    import random
    import re

    import numpy as np

    monkeypatch.setattr(positioning, "RANK_BUCKETS", buckets)
    rng = random.Random(11)
    hoods = ["n1", "n2", "n3", None]
    types = ["Entire Home", "entire home/apt", "Private Room", "Shared Room", None]
    rows = [
        (i, rng.choice(hoods), rng.choice(types), rng.choice([None] + [float(rng.randint(20, 60)) for _ in range(9)]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id bigint, neighbourhood string, room_type string, price double")
    probes_rows = [("n1", "entire", 40.0), ("n2", "Room", 33.0), ("n9", "shared", 25.0), ("n3", "nothing", 50.0),
                   ("n1", None, 45.0), (None, "Private", 30.0), ("n2", "Entire Home", None)]
    probes = spark.createDataFrame(probes_rows, "neighbourhood string, room_type string, price double")
    result = positioning.competitive_position(df, probes)
    got = {(r["neighbourhood"], r["room_type"], r["price"]): r for r in result.collect()}
    for nb, pattern, p in probes_rows:
        comp = [r for r in rows if (nb is not None and r[1] == nb)
                or (pattern is not None and r[2] is not None and re.search(pattern, r[2], re.IGNORECASE))]
        prices = [r[3] for r in comp if r[3] is not None]
        g = got[(nb, pattern, p)]
        assert g["comparable_count"] == len(comp)
        if not comp:
            assert g["error"] == "No comparable listings found" and g["market_median"] is None
            continue
        assert g["market_avg"] == pytest.approx(sum(prices) / len(prices))
        assert g["market_median"] == pytest.approx(float(np.percentile(prices, 50)))
        if p is None:
            assert g["price_percentile"] is None
        else:
            lt = sum(x < p for x in prices)
            le = sum(x <= p for x in prices)
            assert g["price_percentile"] == pytest.approx((lt + le + (1 if le > lt else 0)) * 50 / len(prices))
