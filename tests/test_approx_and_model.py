"""Approximate statistics within their error bounds, and the price model on held-out rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.operators import approx, prediction


@pytest.fixture(scope="module")
def enriched(spark, data_root):
    return jobs.load_enriched(spark, f"{data_root}/sf0.01").cache()


def _acceptable(prices, v, p):
    """``v`` is an input value whose rank span (ties included) comes within 1% of ``p * n``."""
    n = len(prices)
    below = sum(1 for x in prices if x < v)
    at_or_below = sum(1 for x in prices if x <= v)
    return v in prices and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_approx_percentiles_within_rank_error(enriched):
    prices = [r[0] for r in enriched.select("price").collect() if r[0] is not None]
    row = approx.approx_price_percentiles(enriched).collect()[0]
    values = [row[f"p{p}"] for p in (25, 50, 75, 90, 95)]
    assert values == sorted(values)
    for p, v in zip((0.25, 0.5, 0.75, 0.9, 0.95), values):
        assert _acceptable(prices, v, p), (p, v)


def test_approx_neighborhood_medians_within_rank_error(enriched):
    groups = {}
    for r in enriched.select("neighbourhood", "price").collect():
        groups.setdefault(r[0], []).append(r[1])
    rows = approx.approx_neighborhood_medians(enriched).collect()
    assert {r["neighbourhood"] for r in rows} == set(groups)
    for r in rows:
        assert r["listing_count"] == len(groups[r["neighbourhood"]])
        assert _acceptable(groups[r["neighbourhood"]], r["approx_median_price"], 0.5)


def test_approx_distinct_hosts_within_five_percent(enriched):
    exact = {r[0]: r[1] for r in enriched.groupBy("neighbourhood").agg(F.countDistinct("host_id")).collect()}
    exact[None] = enriched.select("host_id").distinct().count()
    rows = approx.approx_distinct_hosts(enriched).collect()
    assert {r["neighbourhood"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["approx_hosts"] - exact[r["neighbourhood"]]) <= 0.05 * exact[r["neighbourhood"]]
    total = next(r for r in rows if r["neighbourhood"] is None)
    assert total["listing_count"] == enriched.count()


def test_price_model_beats_the_mean_on_held_out_rows(spark, data_root):
    data = jobs.load_enriched(spark, f"{data_root}/sf0.1").filter(F.col("price") > 0)
    train, test = data.randomSplit([0.8, 0.2], seed=7)
    model = prediction.fit_price_model(train)
    scored = prediction.predict_price(model, test)
    log_err = scored.select(
        F.avg(F.pow(F.log1p("predicted_price") - F.log1p("price"), 2)).alias("model"),
    ).collect()[0]["model"]
    mean_log = train.select(F.avg(F.log1p("price"))).collect()[0][0]
    base = test.select(F.avg(F.pow(F.lit(mean_log) - F.log1p("price"), 2))).collect()[0][0]
    assert log_err < 0.8 * base, (log_err, base)
    assert scored.count() == test.count()
