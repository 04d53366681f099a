"""Stored tables, ingest, the market run, chart export and the current-listings merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lodgelens import jobs, schemas
from lodgelens.plans import current_listings, export, market_run
from lodgelens.plans.dashboard import dashboard_refresh
from lodgelens.sources import readers, store


def _sample(spark, data_root, name="sf0.001"):
    d = f"{data_root}/{name}"
    return jobs.load_listings(spark, d), jobs.load_calendar(spark, d), jobs.load_reviews(spark, d)


def test_write_table_replaces_and_keeps_on_empty(spark, data_root, scratch):
    listings, _, _ = _sample(spark, data_root)
    first = store.write_table(listings, scratch, "listings").collect()[0]
    n = listings.count()
    assert (first["table_name"], first["row_count"]) == ("listings", n)
    again = store.write_table(listings.limit(7), scratch, "listings").collect()[0]
    assert again["row_count"] == 7
    assert store.read_table(spark, scratch, "listings", schemas.LISTINGS).count() == 7
    empty = store.write_table(listings.limit(0), scratch, "listings").collect()[0]
    assert empty["row_count"] == 0
    assert store.read_table(spark, scratch, "listings", schemas.LISTINGS).count() == 7


def test_read_table_missing_gives_empty(spark, scratch):
    df = store.read_table(spark, scratch, "nothing_here", schemas.LISTINGS)
    assert df.count() == 0 and df.schema == schemas.LISTINGS


def test_missing_input_gives_typed_empty_table(spark, scratch):
    df = readers.read_listings(spark, os.path.join(scratch, "absent.parquet"))
    assert df.count() == 0 and df.schema == schemas.LISTINGS
    cal = readers.read_calendar(spark, os.path.join(scratch, "absent.parquet"))
    assert cal.schema == schemas.CALENDAR


def test_ingest_skips_invalid_and_empty(spark, data_root, scratch):
    listings, calendar, reviews = _sample(spark, data_root)
    out = {r["table_name"]: r["row_count"] for r in store.ingest_all(listings, calendar, reviews, scratch).collect()}
    assert out == {"listings": listings.count(), "calendar": calendar.count(), "reviews": reviews.count()}
    broken = listings.drop("room_type")
    again = store.ingest_all(broken, calendar.limit(0), reviews.limit(3), scratch).collect()
    assert [(r["table_name"], r["row_count"]) for r in again] == [("reviews", 3)]
    assert spark.read.parquet(os.path.join(scratch, "listings")).count() == listings.count()
    assert spark.read.parquet(os.path.join(scratch, "calendar")).count() == calendar.count()


def test_csv_reader_keeps_quoted_newlines(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    # Made-up review text for the test: a quoted line break, a doubled quote and a null token.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n")
        fh.write('1,10,2016-01-02,5,Ann,"two\r\nlines, and a ""quote"""\n')
        fh.write("1,11,2016-01-03,6,Bob,N/A\n")
        fh.write("2,12,,7,Cy,\n")
    rows = readers.read_reviews(spark, path, fmt="csv").orderBy("id").collect()
    assert len(rows) == 3
    assert rows[0]["comments"] == 'two\r\nlines, and a "quote"'
    assert rows[1]["comments"] is None and rows[2]["date"] is None


def test_market_run_writes_three_tables(spark, data_root, scratch):
    listings, calendar, reviews = _sample(spark, data_root)
    out = {r["table_name"]: r["row_count"] for r in
           market_run.run_market_analysis(listings, calendar, reviews, scratch).collect()}
    clean_rows = jobs.load_clean(spark, f"{data_root}/sf0.001").count()
    assert out["enriched_listings"] == clean_rows and out["market_overview"] == 1
    assert out["top_neighborhoods"] == min(10, jobs.load_clean(spark, f"{data_root}/sf0.001")
                                           .select("neighbourhood").distinct().count())
    assert spark.read.parquet(os.path.join(scratch, "top_neighborhoods")).count() == out["top_neighborhoods"]
    rerun = {r["table_name"]: r["row_count"] for r in
             market_run.run_market_analysis(listings, calendar, reviews, scratch).collect()}
    assert rerun == out
    assert market_run.run_market_analysis(listings.limit(0), calendar, reviews, scratch).count() == 0


def test_market_run_with_empty_calendar_gives_null_occupancy(spark, data_root, scratch):
    listings, calendar, reviews = _sample(spark, data_root)
    market_run.run_market_analysis(listings, calendar.limit(0), reviews, scratch).collect()
    enriched = spark.read.parquet(os.path.join(scratch, "enriched_listings"))
    assert enriched.filter(F.col("occupancy_rate").isNotNull()).count() == 0
    assert enriched.filter(F.col("review_count").isNotNull()).count() > 0


def test_dashboard_refresh_stores_each_sheet(spark, data_root, scratch):
    listings, calendar, _ = _sample(spark, data_root)
    rows = {r["sheet"]: r["row_count"] for r in dashboard_refresh(listings, calendar, scratch).collect()}
    assert set(rows) == {"avg_price_by_zipcode", "zipcode_price_map", "weekly_revenue", "avg_price_by_bedrooms",
                         "listings_by_bedrooms"}
    for sheet, n in rows.items():
        assert spark.read.parquet(os.path.join(scratch, sheet)).count() == n


def test_export_continues_past_a_failing_dataset(spark, listings, calendar, reviews, scratch):
    from lodgelens.plans.enrich import enrich_listings

    enriched = enrich_listings(listings, calendar, reviews)
    datasets = (("broken", lambda df: df.select("no_such_column")),) + export.CHART_DATASETS
    rows = {r["name"]: r["row_count"] for r in export.export_chart_data(enriched, scratch, datasets).collect()}
    assert "broken" not in rows
    assert len(rows) == 9 and rows["price_distribution"] == 50 and rows["neighborhood_prices"] == 3


def test_upsert_is_order_and_batch_independent(spark, data_root, scratch):
    listings, _, _ = _sample(spark, data_root)
    whole = current_listings.upsert_listing_scrapes(listings, os.path.join(scratch, "a"))
    expected = sorted(tuple(r) for r in whole.collect())
    assert len(expected) == listings.select("id").distinct().count()
    # Merge the scrapes in two halves, newest half first, then replay everything.
    newer = listings.filter(F.col("scrape_id") % 2 == 0)
    older = listings.filter(F.col("scrape_id") % 2 == 1)
    path = os.path.join(scratch, "b")
    current_listings.upsert_listing_scrapes(newer, path)
    current_listings.upsert_listing_scrapes(older, path)
    replayed = current_listings.upsert_listing_scrapes(listings, path)
    assert sorted(tuple(r) for r in replayed.collect()) == expected


def test_upsert_keeps_newest_scrape(spark, scratch):
    rows = [(1, 10, "2016-01-04", 100.0), (1, 20, "2016-02-01", 120.0), (1, 30, "2016-02-01", 130.0),
            (2, 10, "2016-01-04", 80.0)]
    df = spark.createDataFrame(rows, "id bigint, scrape_id bigint, last_scraped string, price double").withColumn(
        "last_scraped", F.to_date("last_scraped"))
    table = os.path.join(scratch, "t")
    current_listings.upsert_listing_scrapes(df.filter("scrape_id = 30"), table)
    got = {r["id"]: r["price"] for r in current_listings.upsert_listing_scrapes(df, table).collect()}
    assert got == {1: 130.0, 2: 80.0}


def test_tables_in_another_format(spark, data_root, scratch):
    listings, _, _ = _sample(spark, data_root)
    out = store.write_table(listings, scratch, "listings", fmt="orc").collect()[0]
    back = store.read_table(spark, scratch, "listings", schemas.LISTINGS, fmt="orc")
    assert out["row_count"] == back.count() == listings.count()
    assert sorted(back.collect()) == sorted(listings.collect())
