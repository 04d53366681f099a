"""Jobs over a data folder whose tables change, are folders of part files or are CSV."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from lodgelens import jobs
from lodgelens.__main__ import main
from lodgelens.operators import occupancy, reviews as review_ops, workbook
from lodgelens.sources import readers
from lodgelens.streaming.aggregates import progress_folder
from tests.frames import assert_same_rows

TABLES = ("listings", "calendar", "reviews")


@pytest.fixture
def raw(spark, data_root):
    return {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in TABLES}


def test_scrapes_of_several_days_merge(spark, raw, scratch):
    table = f"{scratch}/listings.parquet"
    raw["listings"].filter("id % 2 = 0").write.parquet(table)
    jobs.upsert_listing_scrapes(spark, scratch).collect()
    raw["listings"].filter("id % 2 = 1").write.mode("overwrite").parquet(table)
    spark.catalog.refreshByPath(table)
    assert jobs.upsert_listing_scrapes(spark, scratch).count() == raw["listings"].select("id").distinct().count()


def test_listings_without_a_required_column(spark, raw, scratch):
    for t in TABLES:
        raw[t].write.parquet(f"{scratch}/{t}.parquet")
    assert all(r["present"] for r in jobs.validate_listings(spark, scratch).collect())
    first = {r["table_name"]: r["row_count"] for r in jobs.ingest_all(spark, scratch).collect()}
    assert set(first) == set(TABLES)
    raw["listings"].drop("room_type").write.mode("overwrite").parquet(f"{scratch}/listings.parquet")
    missing = [r["column"] for r in jobs.validate_listings(spark, scratch).collect() if not r["present"]]
    assert missing == ["room_type"]
    assert {r["table_name"] for r in jobs.ingest_all(spark, scratch).collect()} == {"calendar", "reviews"}
    assert spark.read.parquet(f"{jobs.store_dir(spark, scratch)}/listings").count() == first["listings"]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_equal_batch_and_take_late_files(spark, raw, scratch, parts):
    raw["listings"].write.parquet(f"{scratch}/listings.parquet")
    for t in ("calendar", "reviews"):
        raw[t].filter("listing_id % 3 > 0").repartition(parts).write.parquet(f"{scratch}/{t}.parquet")
    for late in (False, True):
        if late:
            for t in ("calendar", "reviews"):
                raw[t].filter("listing_id % 3 = 0").coalesce(1).write.mode("append").parquet(f"{scratch}/{t}.parquet")
                spark.catalog.refreshByPath(f"{scratch}/{t}.parquet")
        calendar, listings = jobs.load_calendar(spark, scratch), jobs.load_listings(spark, scratch)
        for stream, batch in (
            (jobs.calendar_stream_occupancy, occupancy.listing_occupancy(calendar)),
            (jobs.weekly_revenue_stream, workbook.weekly_revenue(listings, calendar)),
            (jobs.review_stream_activity, review_ops.review_activity(jobs.load_reviews(spark, scratch))),
        ):
            assert_same_rows(stream(spark, scratch).toPandas(), batch.toPandas(), rel=1e-9, abs_=1e-6)


def test_weekly_revenue_stream_follows_the_listings(spark, raw, scratch):
    table = f"{scratch}/listings.parquet"
    raw["calendar"].write.parquet(f"{scratch}/calendar.parquet")
    raw["listings"].filter("id % 2 = 0").write.parquet(table)
    jobs.weekly_revenue_stream(spark, scratch).collect()
    raw["listings"].filter("id % 3 > 0").write.mode("append").parquet(table)
    spark.catalog.refreshByPath(table)
    expected = jobs.weekly_revenue(spark, scratch).toPandas()
    assert_same_rows(jobs.weekly_revenue_stream(spark, scratch).toPandas(), expected, rel=1e-9, abs_=1e-6)


def test_stream_starts_over_when_its_files_are_replaced(spark, raw, scratch):
    table = f"{scratch}/reviews.parquet"
    raw["reviews"].coalesce(1).write.parquet(f"{scratch}/staged")
    name = next(p for p in Path(scratch, "staged").glob("*.parquet"))
    os.mkdir(table)
    shutil.copyfile(name, f"{table}/day.parquet")
    jobs.review_stream_activity(spark, scratch).collect()
    raw["reviews"].filter("listing_id % 2 = 0").coalesce(1).write.parquet(f"{scratch}/fewer")
    name = next(p for p in Path(scratch, "fewer").glob("*.parquet"))
    shutil.copyfile(name, f"{table}/day.parquet")
    expected = raw["reviews"].filter("listing_id % 2 = 0").select("listing_id").distinct().count()
    assert jobs.review_stream_activity(spark, scratch).count() == expected


@pytest.mark.parametrize("marker", ["true", "false"])
def test_stream_starts_over_when_its_folder_is_overwritten(spark, raw, scratch, marker):
    table = f"{scratch}/reviews.parquet"
    option = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": marker}
    for _ in range(2):
        raw["reviews"].coalesce(1).write.options(**option).mode("overwrite").parquet(table)
        counted = jobs.review_stream_activity(spark, scratch).agg({"review_count": "sum"}).first()[0]
        assert counted == raw["reviews"].count()


def test_stream_progress_with_added_and_removed_files(spark, scratch):
    table, work = f"{scratch}/reviews.parquet", f"{scratch}/work"
    spark.range(3).coalesce(1).write.parquet(table)
    first = progress_folder(spark, table, work)
    old = next(Path(table).glob("*.parquet"))
    spark.range(3).coalesce(1).write.mode("append").parquet(table)
    assert progress_folder(spark, table, work) == first
    old.unlink()
    assert progress_folder(spark, table, work, keep_removed=True) == first
    assert progress_folder(spark, table, work) != first


def test_csv_folder(spark, scratch):
    # Made-up rows for the test: columns out of order, null tokens in every type, a line break in quotes.
    files = {
        "listings": 'price,id,room_type,name,neighbourhood,host_id,accommodates,description\n'
                    '"$1,250.00",1,Private room,Den,Quay,9,2,"two\nlines"\n$80.00,2,Private room,NA,Quay,nan,NA,\n',
        "calendar": "price,listing_id,available,date\n$70.00,1,t,2016-01-04\nNA,1,f,NA\n",
        "reviews": "id,listing_id,date,comments\n5,1,2016-01-02,fine\n",
    }
    for t, text in files.items():
        with open(f"{scratch}/{t}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    rows = jobs.read_listings(spark, scratch).orderBy("id").collect()
    assert [(r["id"], r["price"], r["name"], r["host_id"], r["accommodates"]) for r in rows] == [(1, 1250.0, "Den", 9, 2), (2, 80.0, None, None, None)]
    assert rows[0]["description"] == "two\nlines"
    nights = jobs.read_calendar(spark, scratch).orderBy("available").collect()
    assert [(r["available"], r["price"], r["date"] is None) for r in nights] == [(False, None, True), (True, 70.0, False)]
    assert readers.read_reviews(spark, f"{scratch}/reviews.csv", "csv").count() == 1
    scored = jobs.score_price(spark, scratch, 100.0, "Quay", None).collect()[0]
    assert (scored["comparable_count"], scored["market_avg"], scored["price_percentile"]) == (2, 665.0, 50.0)


def test_score_price_from_the_command_line(raw, scratch, capfd):
    for t in TABLES:
        raw[t].write.parquet(f"{scratch}/{t}.parquet")
    assert main(["score_price", scratch, "--price", "120", "--room-type", "entire"]) == 0
    assert "comparable_count" in capfd.readouterr().out
