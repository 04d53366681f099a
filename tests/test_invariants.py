"""Invariants: joins keep row counts, shares and bins add up, results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.operators import charts, market, neighborhoods, occupancy, reviews
from lodgelens.operators.cleaning import clean_listings
from lodgelens.plans.enrich import enrich_listings
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = f"{data_root}/odd"
    return jobs.load_listings(spark, d), jobs.load_calendar(spark, d), jobs.load_reviews(spark, d)


def test_attaching_features_keeps_rows(tables):
    listings, calendar, review_rows = tables
    clean = clean_listings(listings)
    n = clean.count()
    assert occupancy.add_occupancy_metrics(clean, calendar).count() == n
    assert reviews.add_review_metrics(clean, review_rows).count() == n
    assert neighborhoods.add_neighborhood_rankings(clean).count() == n
    assert enrich_listings(listings, calendar, review_rows).count() == n


def test_shares_and_bins_add_up(tables):
    listings, calendar, review_rows = tables
    enriched = enrich_listings(listings, calendar, review_rows)
    shares = market.room_type_distribution(enriched).agg(F.sum("percentage")).collect()[0][0]
    assert shares == pytest.approx(100.0)
    summary = market.room_type_summary(listings).agg(F.sum("market_share")).collect()[0][0]
    assert summary == pytest.approx(100.0)
    capped = enriched.filter(F.col("price") <= 500).count()
    assert charts.price_histogram(enriched).agg(F.sum("count")).collect()[0][0] == capped
    assert charts.availability_histogram(enriched).agg(F.sum("count")).collect()[0][0] == enriched.count()


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, tables, partitions):
    listings, calendar, review_rows = tables
    base = enrich_listings(listings, calendar, review_rows)
    shuffled = enrich_listings(
        listings.repartition(partitions), calendar.repartition(partitions), review_rows.repartition(partitions)
    )
    assert_same_rows(shuffled.toPandas(), base.toPandas())
    assert_same_rows(
        neighborhoods.top_neighborhoods(shuffled).toPandas(), neighborhoods.top_neighborhoods(base).toPandas()
    )
