"""Plan checks: work stays in the JVM, filters and projections reach the scans, the calendar is read once."""

from __future__ import annotations

import inspect
import re

import pytest

from lodgelens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_job(function) -> bool:
    """A job needs a session and a data folder, and nothing else."""
    needed = [p.name for p in inspect.signature(function).parameters.values() if p.default is p.empty]
    return function.__module__ == jobs.__name__ and needed == ["spark", "data_dir"]


JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if _is_job(f) and not n.startswith(("_", "load_", "store_dir"))]
PLANNED = sorted(set(JOBS) - {
    # these run actions (writes, streams, model fitting) before returning
    "write_table", "read_table", "ingest_all", "run_market_analysis", "dashboard_refresh", "export_chart_data",
    "upsert_listing_scrapes", "calendar_stream_occupancy", "weekly_revenue_stream", "review_stream_activity",
    "price_prediction", "amenity_bundles", "market_drilldown", "ingest_csv_files", "scored_review_stream",
})


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_enrichment_reads_calendar_once_with_pruned_columns(spark, data_root):
    from lodgelens.plans.enrich import enrich_listings

    d = f"{data_root}/sf0.001"
    enriched = enrich_listings(jobs.load_listings(spark, d), jobs.load_calendar(spark, d), jobs.load_reviews(spark, d))
    plan = _plan(enriched)
    scans = re.findall(r"FileScan parquet [^\n]*calendar\.parquet[^\n]*", plan)
    assert len(scans) == 1, scans
    assert "ReadSchema: struct<listing_id:bigint,date:date,available:string,price:string>" in scans[0]


def test_weekly_revenue_pushes_date_filter(spark, data_root):
    plan = _plan(jobs.weekly_revenue(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "calendar.parquet" in line)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2016-01-13)" in scan


def test_map_points_prune_columns(spark, data_root):
    from lodgelens.operators import charts
    from lodgelens.sources import readers

    df = charts.price_map_points(readers.read_listings(spark, f"{data_root}/sf0.001/listings.parquet"))
    scan = next(line for line in _plan(df).splitlines() if "listings.parquet" in line)
    assert "ReadSchema: struct<id:bigint,latitude:double,longitude:double,price:string>" in scan


def test_nightly_advice_joins_nights_with_listings_only(spark, data_root):
    # Each further join would hold tables of markets and medians in the driver to send them out.
    assert len(re.findall(r"\w*Join\b", _plan(jobs.nightly_price_advice(spark, f"{data_root}/sf0.001")))) == 1


def test_pairs_of_listings_with_shared_guests_are_not_shuffled(spark, data_root):
    plan = _plan(jobs.guest_overlap(spark, f"{data_root}/sf0.001"))
    assert "Exchange" in plan and not re.search(r"Exchange [^\n]*competitor_id", plan)


def test_neighbour_search_drops_far_pairs_while_joining(spark, data_root):
    plan = _plan(jobs.nearby_comparables(spark, f"{data_root}/sf0.001"))
    assert re.search(r"Join [^\n]*<= reach#", plan)


def test_listing_days_sorts_no_calendar_rows(spark, data_root):
    # A listing may report very many rows per night; sorting them would take one task's memory.
    plan = _plan(jobs.listing_days(spark, f"{data_root}/sf0.001"))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
