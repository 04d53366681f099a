"""Every query with a DuckDB statement of its result gives the same rows in Spark.

The statements run over the raw tables in an in-process DuckDB; they state
each result directly (brute-force joins, row-level aggregates), so they check
the Spark plans' shortcuts.  Both the regular sample and the odd sample, with
NULLs, repeated rows and repeated keys, are compared.
"""

from __future__ import annotations

import pytest

from lodgelens import jobs
from lodgelens.operators import (
    amenities,
    booked,
    charts,
    cleaning,
    correlation,
    gaps,
    guests,
    local_markets,
    market,
    neighborhoods,
    nightly,
    occupancy,
    positioning,
    price,
    reviews,
    scrapes,
    spatial,
    workbook,
)
from lodgelens.plans import dashboard, drilldown, enrich, market_run, report, vetting
from lodgelens.plans.enrich import with_views
from lodgelens.sources import readers, store
from lodgelens.streaming import aggregates
from tests.frames import assert_same_rows, duckdb_connection

COMPLETE = {
    "read_listings": readers.READ_LISTINGS_SQL,
    "read_calendar": readers.READ_CALENDAR_SQL,
    "read_reviews": readers.READ_REVIEWS_SQL,
    "parse_money": readers.PARSE_MONEY_SQL,
    "parse_flag": readers.PARSE_FLAG_SQL,
    "validate_listings": readers.VALIDATE_LISTINGS_SQL,
    "filter_valid_price": cleaning.FILTER_VALID_PRICE_SQL,
    "standardize_room_type": cleaning.STANDARDIZE_ROOM_TYPE_SQL,
    "fill_text_defaults": cleaning.FILL_TEXT_DEFAULTS_SQL,
    "fill_numeric_zero": cleaning.FILL_NUMERIC_ZERO_SQL,
    "clean_listings": cleaning.CLEAN_LISTINGS_SQL,
    "remove_outliers": cleaning.REMOVE_OUTLIERS_SQL,
    "enrich_listings": enrich.ENRICH_LISTINGS_SQL,
    "add_price_features": enrich.ADD_PRICE_FEATURES_SQL,
    "add_occupancy_metrics": enrich.ADD_OCCUPANCY_METRICS_SQL,
    "add_review_metrics": enrich.ADD_REVIEW_METRICS_SQL,
    "add_neighborhood_rankings": enrich.ADD_NEIGHBORHOOD_RANKINGS_SQL,
    "write_table": store.WRITE_TABLE_SQL,
    "read_table": readers.READ_LISTINGS_SQL,
    "vet_market_data": vetting.VET_MARKET_DATA_SQL,
    "ingest_all": store.INGEST_ALL_SQL,
    "guest_overlap": guests.GUEST_OVERLAP_SQL,
    "scored_review_stream": aggregates.SCORED_REVIEW_STREAM_SQL,
}

OVER_VIEWS = {
    "amenity_price_premium": amenities.AMENITY_PRICE_PREMIUM_SQL,
    "market_drilldown": drilldown.MARKET_DRILLDOWN_SQL,
    "nearby_comparables": spatial.NEARBY_COMPARABLES_SQL,
    "price_hot_spots": spatial.PRICE_HOT_SPOTS_SQL,
    "competitive_position_by_city": local_markets.COMPETITIVE_POSITION_BY_CITY_SQL,
    "nightly_price_advice": nightly.NIGHTLY_PRICE_ADVICE_SQL,
    "booked_price_estimate": booked.BOOKED_PRICE_ESTIMATE_SQL,
    "stranded_nights": gaps.STRANDED_NIGHTS_SQL,
    "price_per_person": price.PRICE_PER_PERSON_SQL,
    "log_price": price.LOG_PRICE_SQL,
    "price_category": price.PRICE_CATEGORY_SQL,
    "price_zscore": price.PRICE_ZSCORE_SQL,
    "price_zscore_global": price.PRICE_ZSCORE_GLOBAL_SQL,
    "listing_occupancy": occupancy.LISTING_OCCUPANCY_SQL,
    "calendar_stream_occupancy": occupancy.LISTING_OCCUPANCY_SQL,
    "seasonal_occupancy": occupancy.SEASONAL_OCCUPANCY_SQL,
    "revenue_potential": occupancy.REVENUE_POTENTIAL_SQL,
    "review_activity": reviews.REVIEW_ACTIVITY_SQL,
    "review_stream_activity": reviews.REVIEW_ACTIVITY_SQL,
    "neighborhood_stats": neighborhoods.NEIGHBORHOOD_STATS_SQL,
    "neighborhood_rank": neighborhoods.NEIGHBORHOOD_RANK_SQL,
    "price_vs_neighborhood": neighborhoods.PRICE_VS_NEIGHBORHOOD_SQL,
    "neighborhood_summary": neighborhoods.NEIGHBORHOOD_SUMMARY_SQL,
    "top_neighborhoods": neighborhoods.TOP_NEIGHBORHOODS_SQL,
    "top_neighborhood": neighborhoods.TOP_NEIGHBORHOOD_SQL,
    "neighborhood_seasonality": neighborhoods.NEIGHBORHOOD_SEASONALITY_SQL,
    "revenue_by_neighborhood": neighborhoods.REVENUE_BY_NEIGHBORHOOD_SQL,
    "market_totals": market.MARKET_TOTALS_SQL,
    "host_concentration": market.HOST_CONCENTRATION_SQL,
    "superhost_comparison": market.SUPERHOST_COMPARISON_SQL,
    "monthly_review_volume": reviews.MONTHLY_REVIEW_VOLUME_SQL,
    "monthly_calendar_trend": occupancy.MONTHLY_CALENDAR_TREND_SQL,
    "weekday_price_premium": occupancy.WEEKDAY_PRICE_PREMIUM_SQL,
    "neighborhood_price_trend": occupancy.NEIGHBORHOOD_PRICE_TREND_SQL,
    "average_occupancy": market.AVERAGE_OCCUPANCY_SQL,
    "seasonality": market.SEASONALITY_SQL,
    "price_statistics": market.PRICE_STATISTICS_SQL,
    "price_by_room_type": market.PRICE_BY_ROOM_TYPE_SQL,
    "market_share": market.MARKET_SHARE_SQL,
    "room_type_summary": market.ROOM_TYPE_SUMMARY_SQL,
    "dominant_room_type": market.DOMINANT_ROOM_TYPE_SQL,
    "room_type_distribution": market.ROOM_TYPE_DISTRIBUTION_SQL,
    "market_overview": market.MARKET_OVERVIEW_SQL,
    "estimate_revenue": market.ESTIMATE_REVENUE_SQL,
    "market_report": report.MARKET_REPORT_SQL,
    "percentile_of_score": positioning.PERCENTILE_OF_SCORE_SQL,
    "position_label": positioning.POSITION_LABEL_SQL,
    "price_recommendation": positioning.PRICE_RECOMMENDATION_SQL,
    "comparables": positioning.COMPARABLES_SQL,
    "competitive_position": positioning.COMPETITIVE_POSITION_SQL,
    "correlation_matrix": correlation.CORRELATION_MATRIX_SQL,
    "price_factors": correlation.PRICE_FACTORS_SQL,
    "price_histogram": charts.PRICE_HISTOGRAM_SQL,
    "availability_histogram": charts.AVAILABILITY_HISTOGRAM_SQL,
    "density_curve": charts.DENSITY_CURVE_SQL,
    "neighborhood_price_bars": charts.NEIGHBORHOOD_PRICE_BARS_SQL,
    "room_type_box_stats": charts.ROOM_TYPE_BOX_STATS_SQL,
    "price_map_points": charts.PRICE_MAP_POINTS_SQL,
    "reviews_vs_price": charts.REVIEWS_VS_PRICE_SQL,
    "price_category_counts": charts.PRICE_CATEGORY_COUNTS_SQL,
    "listing_days": workbook.LISTING_DAYS_SQL,
    "avg_price_by_zipcode": workbook.AVG_PRICE_BY_ZIPCODE_SQL,
    "zipcode_price_map": workbook.ZIPCODE_PRICE_MAP_SQL,
    "weekly_revenue": workbook.WEEKLY_REVENUE_SQL,
    "weekly_revenue_stream": workbook.WEEKLY_REVENUE_SQL,
    "avg_price_by_bedrooms": workbook.AVG_PRICE_BY_BEDROOMS_SQL,
    "listings_by_bedrooms": workbook.LISTINGS_BY_BEDROOMS_SQL,
    "upsert_listing_scrapes": scrapes.LATEST_SCRAPES_SQL,
    "price_changes": scrapes.PRICE_CHANGES_SQL,
    "run_market_analysis": market_run.RUN_MARKET_ANALYSIS_SQL,
    "dashboard_refresh": dashboard.DASHBOARD_REFRESH_SQL,
}

STATEMENTS = {**COMPLETE, **{k: with_views(v) for k, v in OVER_VIEWS.items()}}

#: Columns holding large identifiers make Pearson coefficients sensitive to the
#: summation algorithm; both engines agree far inside this bound.
TOLERANCE = {"correlation_matrix": 1e-6, "price_factors": 1e-6}

SAMPLES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {s: duckdb_connection(f"{data_root}/{s}") for s in SAMPLES}
    yield cons
    for c in cons.values():
        c.close()


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, connections, sample, name):
    data_dir = f"{data_root}/{sample}"
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = connections[sample].execute(STATEMENTS[name]).df()
    rel = TOLERANCE.get(name, 1e-9)
    assert_same_rows(got, expected, rel=rel, abs_=1e-9)
