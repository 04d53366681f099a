"""Crowded places, frequent travellers, honest forecasts and CSV files with odd values."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pytest

from lodgelens.operators import forecast, guests, spatial
from lodgelens.plans import csv_ingest

SCRAPED = dt.date(2020, 1, 1)


def test_neighbours_in_a_tower_and_across_the_date_line(spark):
    # Invented places: a tower with 300 flats, two islands on both sides of the date line, and one lone cabin.
    rows = [(i, "Flat", 10.0 + i, 10.0, 10.0) for i in range(300)]
    rows += [(400, "Island", 50.0, 0.0, 179.999), (401, "Island", 70.0, 0.0, -179.999), (402, "Island", 90.0, 0.0, 0.0), (500, "Cabin", 60.0, 80.0, 0.0)]
    table = spark.createDataFrame([(*r, SCRAPED, 1) for r in rows],
                                  "id long, room_type string, price double, latitude double, longitude double, last_scraped date, scrape_id long")
    got = {r.id: r for r in spatial.nearby_comparables(table).collect()}
    assert len(got) == len(rows)
    assert (got[200].nearby_median, got[200].radius_km) == (14.5, 0.0)  # flats 0 to 9
    assert got[5].nearby_median == 15.0  # flats 0 to 10 without itself: the mean of 14 and 16
    near = {r.id: r for r in spatial.nearby_comparables(table, k=1).collect()}
    assert near[400].nearby_median == 70.0 and near[401].nearby_median == 50.0 and near[400].radius_km < 1
    assert (got[500].neighbour_count, got[500].radius_km, got[500].price_gap) == (0, None, None)


def test_frequent_travellers_are_paired_in_parts(spark, monkeypatch):
    stays = [(listing, 1) for listing in range(40)] + [(listing, 2) for listing in range(3)] + [(99, g) for g in range(50, 90)]
    reviews = spark.createDataFrame(stays * 2, "listing_id long, reviewer_id long")
    whole = sorted(map(tuple, guests.guest_overlap(reviews).collect()))
    monkeypatch.setattr(guests, "STAYS_AT_ONCE", 3)
    assert whole == sorted(map(tuple, guests.guest_overlap(reviews).collect()))
    assert whole[0] == (0, 1, 1, 2, pytest.approx(4 / 42), 1.0)


def test_listings_are_compared_a_few_at_a_time(monkeypatch):
    stays = [(t, listing) for t in range(12) for listing in range(t % 3, 30, t % 4 + 1)]
    sizes = Counter(listing for _, listing in stays)
    part = pa.table({"reviewer_id": [t for t, _ in stays], "listing_id": [x for _, x in stays], "guests": [sizes[x] for _, x in stays],
                     "everyone": [100] * len(stays), "mine": [x % 2 == 0 for _, x in stays]})
    whole = guests._closest(4)(part)
    assert set(whole["listing_id"].to_pylist()) == set(range(0, 30, 2)) and max(whole["rank"].to_pylist()) == 4
    for pairs in (1, 100, 500):
        monkeypatch.setattr(guests, "PAIRS_AT_ONCE", pairs)
        assert guests._closest(4)(part) == whole


def test_forecast_beats_last_year_and_knows_no_later_reviews(spark, data_root):
    from lodgelens import jobs

    listings, reviews = jobs.load_listings(spark, f"{data_root}/sf0.01"), jobs.load_reviews(spark, f"{data_root}/sf0.01")
    table = forecast.review_demand_forecast(listings, reviews).toPandas()
    past = table[table["actual"].notna()]
    missed, naive = ((past[c] - past["actual"]).abs().sum() for c in ("forecast", "last_year"))
    assert missed <= 0.9 * naive and (table["forecast"] >= 0).all()
    earlier = forecast.review_demand_forecast(listings, reviews.filter("date < '2015-01-01'")).toPandas()
    both = past.merge(earlier, on=["neighbourhood", "month"])
    assert (both["forecast_x"] - both["forecast_y"]).abs().max() < 1e-12


def test_csv_files_keep_odd_text_and_undeclared_columns(spark, tmp_path):
    # Made-up files: null tokens, doubled quotes, quoted line breaks, columns in another order and unknown ones.
    header = "price,room_type,longitude,latitude,neighbourhood,host_id,name,id,stars,tag,whole"
    rows = ['"$1,250.00",Hotel room,1.5,2.5,NA,7,"say ""hi""\r\nthere ",1,4.5,4,10', "$0.00,null,1,2,n/a,7, x,2,,n/a,", ",None,1,2,Old Quay,7.0,<NA>,3,-1e3,x7,NULL"]
    (tmp_path / "listings.csv").write_bytes("\n".join([header, *rows, ""]).encode())
    (tmp_path / "calendar.csv").write_text("date,listing_id,available,price\n2016-01-04,1,t,$5.00\n2016-01-05,1,f,\n")
    (tmp_path / "reviews.csv").write_text('comments,id\n"a\nb",1\n')
    profile = csv_ingest.ingest_csv_files(spark, str(tmp_path), str(tmp_path / "store"))
    got = {(r.table_name, r.column_name): (r.row_count, r.filled_count, r.distinct_count, r.total) for r in profile.collect()}
    assert got["listings", "price"] == (3, 2, 2, 1250.0) and got["listings", "host_id"] == (3, 3, 1, 21.0)
    assert got["listings", "stars"] == (3, 2, 2, -995.5) and got["listings", "whole"] == (3, 1, 1, 10.0) and got["listings", "tag"] == (3, 2, 2, 3.0)
    assert got["calendar", "available"] == (2, 2, 2, 1.0) and got["calendar", "date"] == (2, 2, 2, None)
    stored = spark.read.parquet(str(tmp_path / "store" / "listings"))
    assert {r.id: r.name for r in stored.collect()} == {1: 'say "hi"\r\nthere ', 2: " x", 3: None}
    assert dict(stored.dtypes) | {"stars": "double", "whole": "bigint", "tag": "string"} == dict(stored.dtypes)
    assert spark.read.parquet(str(tmp_path / "store" / "reviews")).first().comments == "a\nb"
    (tmp_path / "listings.csv").write_text("id,name\n1,x\n")
    with pytest.raises(ValueError, match="host_id"):
        csv_ingest.ingest_csv_files(spark, str(tmp_path), str(tmp_path / "store"))
