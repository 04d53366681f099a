"""Streaming aggregates: equal to the batch result, across restarts and late files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.operators import occupancy, reviews as review_ops, workbook
from lodgelens.sources import readers
from lodgelens.streaming import aggregates
from tests.frames import assert_same_rows


def _split(df, folder, parts):
    """Write ``df`` as numbered Parquet files, one per part, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _move_in(src_root, dst, name):
    """Publish one written part as a single file in the watched folder."""
    src = os.path.join(src_root, name)
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.link(os.path.join(src, files[0]), os.path.join(dst, f"{name}.parquet"))


def test_calendar_stream_survives_restart_and_late_rows(spark, data_root, scratch):
    raw = readers.read_calendar_raw(spark, f"{data_root}/sf0.001/calendar.parquet")
    staged, watched, work = (os.path.join(scratch, p) for p in ("staged", "watched", "work"))
    os.makedirs(watched)
    # The last part holds early nights, as late rows do.
    parts = [F.col("date") >= "2016-07-01", (F.col("date") < "2016-07-01") & (F.col("date") >= "2016-03-01"),
             F.col("date") < "2016-03-01"]
    _split(raw, staged, parts)
    _move_in(staged, watched, "part0")
    aggregates.calendar_occupancy_stream(spark, watched, work).collect()
    _move_in(staged, watched, "part1")
    _move_in(staged, watched, "part2")
    got = aggregates.calendar_occupancy_stream(spark, watched, work, max_files_per_trigger=1)
    expected = occupancy.listing_occupancy(readers.parse_calendar(raw))
    assert_same_rows(got.toPandas(), expected.toPandas())
    # A restart with nothing new changes nothing.
    again = aggregates.calendar_occupancy_stream(spark, watched, work)
    assert_same_rows(again.toPandas(), expected.toPandas())


def test_review_stream_matches_batch(spark, data_root, scratch):
    raw = jobs.load_reviews(spark, f"{data_root}/sf0.001")
    staged, watched, work = (os.path.join(scratch, p) for p in ("staged", "watched", "work"))
    os.makedirs(watched)
    _split(raw, staged, [F.col("id") % 2 == 0, F.col("id") % 2 == 1])
    _move_in(staged, watched, "part0")
    aggregates.review_activity_stream(spark, watched, work).collect()
    _move_in(staged, watched, "part1")
    got = aggregates.review_activity_stream(spark, watched, work)
    assert_same_rows(got.toPandas(), review_ops.review_activity(raw).toPandas())


def test_weekly_revenue_stream_matches_batch(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    raw = readers.read_calendar_raw(spark, f"{d}/calendar.parquet")
    listings = jobs.load_listings(spark, d)
    staged, watched, work = (os.path.join(scratch, p) for p in ("staged", "watched", "work"))
    os.makedirs(watched)
    _split(raw, staged, [F.col("date") >= "2016-06-01", F.col("date") < "2016-06-01"])
    _move_in(staged, watched, "part0")
    aggregates.weekly_revenue_stream(spark, watched, listings, work).collect()
    _move_in(staged, watched, "part1")
    got = aggregates.weekly_revenue_stream(spark, watched, listings, work)
    expected = workbook.weekly_revenue(listings, readers.parse_calendar(raw))
    assert_same_rows(got.toPandas(), expected.toPandas(), rel=1e-9, abs_=1e-6)


def test_batch_log_snapshot_keeps_result(spark, data_root, scratch):
    raw = readers.read_calendar_raw(spark, f"{data_root}/sf0.001/calendar.parquet")
    staged, watched, work = (os.path.join(scratch, p) for p in ("staged", "watched", "work"))
    os.makedirs(watched)
    parts = [F.col("date") < "2016-04-01", (F.col("date") >= "2016-04-01") & (F.col("date") < "2016-08-01"),
             (F.col("date") >= "2016-08-01") & (F.col("date") < "2016-11-01"), F.col("date") >= "2016-11-01"]
    _split(raw, staged, parts)
    for i in range(3):
        _move_in(staged, watched, f"part{i}")
    aggregates.calendar_occupancy_stream(spark, watched, work, max_files_per_trigger=1).collect()
    output = os.path.join(work, "output")
    state_schema = aggregates._OCCUPANCY_STATE
    before = aggregates.latest_per_key(spark, output, ["listing_id"], state_schema).toPandas()
    compacted = aggregates.latest_per_key(spark, output, ["listing_id"], state_schema, compact_every=1).toPandas()
    assert os.path.isdir(output + "_snapshots")
    assert_same_rows(compacted, before)
    _move_in(staged, watched, "part3")
    got = aggregates.calendar_occupancy_stream(spark, watched, work, max_files_per_trigger=1)
    expected = occupancy.listing_occupancy(readers.parse_calendar(raw))
    assert_same_rows(got.toPandas(), expected.toPandas())
