"""Listings that compete for the same guests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import spread

COMPETITORS = 10
#: Stays, of guests with several, whose listings a task compares with all others of the same guests.
STAYS_AT_ONCE = 20_000
#: Pairs of stays that a task holds at a time.
PAIRS_AT_ONCE = 2_000_000


def _closest(most: int):
    """Function that finds the ``most`` closest competitors of the listings marked ``mine``, a few listings at a time."""
    def rank(stays: pa.Table) -> pa.Table:
        stays = stays.sort_by("reviewer_id")
        traveller, listing, size = (stays[c].to_numpy() for c in ("reviewer_id", "listing_id", "guests"))
        ids, first, code = np.unique(listing, return_index=True, return_inverse=True)
        size, everyone = size[first], stays["everyone"][0].as_py()
        mine = np.flatnonzero(stays["mine"].to_numpy())
        mine = mine[np.argsort(code[mine], kind="stable")]
        start = np.searchsorted(traveller, traveller[mine])
        stay_count = np.searchsorted(traveller, traveller[mine], side="right") - start
        # Whole listings go together; one listing alone meets each stay once at most.
        ends = np.append(np.flatnonzero(np.diff(code[mine])) + 1, len(mine))
        total = np.append(0, np.cumsum(stay_count))
        found, low = [], 0
        while low < len(mine):
            high = ends[max(np.searchsorted(total[ends], total[low] + PAIRS_AT_ONCE, side="right") - 1, np.searchsorted(ends, low, side="right"))]
            counts = stay_count[low:high]
            met = np.arange(counts.sum()) + np.repeat(start[low:high] - (total[low:high] - total[low]), counts)
            pairs, shared = np.unique(np.repeat(code[mine[low:high]], counts) * len(ids) + code[met], return_counts=True)
            a, b = np.divmod(pairs, len(ids))
            expected, overlap = size[a] * size[b] / everyone, shared / (size[a] + size[b] - shared)
            kept = np.flatnonzero((a != b) & (shared > expected))
            kept = kept[np.lexsort((b[kept], -overlap[kept], a[kept]))]
            place = np.arange(len(kept)) - np.searchsorted(a[kept], a[kept]) + 1
            kept, place = kept[place <= most], place[place <= most]
            found.append((ids[a[kept]], place, ids[b[kept]], shared[kept], expected[kept], overlap[kept]))
            low = high
        names = ["listing_id", "rank", "competitor_id", "shared_guests", "expected_guests", "overlap"]
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names)

    return rank


def guest_overlap(reviews: DataFrame, most: int = COMPETITORS) -> DataFrame:
    """Each listing's closest competitors: those that share more guests with it than chance explains.

    Only listings with a guest in common are ever paired.  Listings are dealt
    over tasks, each of which gets all stays of its listings' guests.  It pairs
    a few listings at a time with the others and keeps only their closest, so
    the pairs that frequent travellers make are never stored or shuffled.
    """
    stays = reviews.select("listing_id", "reviewer_id").distinct()
    sizes = stays.groupBy("listing_id").agg(F.count("*").alias("guests"))
    travellers = stays.groupBy("reviewer_id").agg(F.count("*").alias("stays"))
    totals = travellers.agg(F.struct(
        F.count("*").alias("everyone"), F.ceil(F.sum(F.when(F.col("stays") > 1, F.col("stays"))) / STAYS_AT_ONCE).alias("parts"))).scalar()
    shared = stays.join(travellers.filter("stays > 1").drop("stays"), "reviewer_id").join(sizes, "listing_id").withColumn("_totals", totals).select(
        "reviewer_id", "listing_id", "guests", "_totals.everyone", F.pmod(F.xxhash64("listing_id"), F.col("_totals.parts")).alias("home"))
    parts = shared.select("reviewer_id", F.col("home").alias("part")).distinct()
    dealt = shared.join(parts, "reviewer_id").withColumn("mine", F.col("home") == F.col("part")).drop("home")
    return spread(dealt, "part").groupBy("part").applyInArrow(
        _closest(most), "listing_id long, rank long, competitor_id long, shared_guests long, expected_guests double, overlap double")


# DuckDB statement over the raw tables, used by the test suite to cross-check
# the Spark operator.

GUEST_OVERLAP_SQL = """
WITH stays AS (SELECT DISTINCT listing_id, reviewer_id FROM reviews),
sizes AS (SELECT listing_id, count(*) AS n FROM stays GROUP BY ALL),
pairs AS (
    SELECT a.listing_id, b.listing_id AS competitor_id, count(*) AS shared_guests
    FROM stays a JOIN stays b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id GROUP BY ALL
), scored AS (
    SELECT p.*, a.n * b.n / (SELECT count(DISTINCT reviewer_id) FROM stays) AS expected_guests,
           shared_guests / (a.n + b.n - shared_guests) AS overlap
    FROM pairs p JOIN sizes a ON a.listing_id = p.listing_id JOIN sizes b ON b.listing_id = p.competitor_id
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY overlap DESC, competitor_id) AS rank, competitor_id,
       shared_guests, expected_guests, overlap
FROM scored WHERE shared_guests > expected_guests QUALIFY rank <= 10"""
