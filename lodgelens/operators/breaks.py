"""Months in which a listing's rating moved to a new lasting level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scored reviews that a level needs at least.
LEAST_REVIEWS = 5
#: Costs closer than this count as equal.
SAME_COST = 1e-9


def level_starts(n: np.ndarray, total: np.ndarray, square: np.ndarray) -> list[int]:
    """First months of the levels that fit best, from each month's number of scores, their sum and sum of squares.

    The cost of a division is the squared distance of all scores from their
    level's mean, plus ``2 v ln(n)`` a cut, with ``v`` the variance of all ``n``
    scores.  The best division of what begins at each month is found from the
    last month back, so that of equal costs the fewest and then the earliest
    cuts win.
    """
    sums = np.array([np.append(0, np.cumsum(x)) for x in (n, total, square)], float)
    count, months = int(sums[0, -1]), len(n)
    variance = (sums[2, -1] - sums[1, -1] ** 2 / count) / (count - 1) if count > 1 else 0.0
    if count < 2 * LEAST_REVIEWS or variance <= 0:
        return [0]
    penalty = 2 * variance * np.log(count)
    cost, cuts, after = np.full(months + 1, np.inf), np.zeros(months + 1, int), np.full(months + 1, months)
    cost[months], cuts[months] = -penalty, -1
    for start in range(months - 1, -1, -1):
        size, first, second = sums[:, start + 1 :] - sums[:, start : start + 1]
        whole = np.where(size >= LEAST_REVIEWS, second - first**2 / np.maximum(size, 1) + penalty + cost[start + 1 :], np.inf)
        if np.isfinite(whole.min()):
            near = np.flatnonzero(whole <= whole.min() + SAME_COST)
            end = near[cuts[start + 1 + near].argmin()]
            cost[start], cuts[start], after[start] = whole[end], cuts[start + 1 + end] + 1, start + 1 + end
    starts = [0]
    while after[starts[-1]] < months:
        starts.append(int(after[starts[-1]]))
    return starts


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["listing_id", "month", "reviews_before", "reviews_after", "level_before", "level_after"]
    for batch in batches:
        rows = []
        for listing, months in zip(batch.column("listing_id").to_pylist(), batch.column("months").to_pylist(), strict=True):
            n, total, square = (np.array([m[c] for m in months]) for c in ("n", "total", "square"))
            starts = level_starts(n, total, square)
            sizes, sums = np.add.reduceat(n, starts), np.add.reduceat(total, starts)
            for k in range(1, len(starts)):
                rows.append((listing, months[starts[k]]["month"], *sizes[k - 1 : k + 1], *(sums / sizes)[k - 1 : k + 1]))
        kinds = [pa.int64(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def rating_breaks(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per change of level: its month, and the size and mean score of the levels before and after.

    Copies of a review or a score count once.  Scores are summed per listing
    and month first, so the search sees one short series for each listing,
    however many reviews it has.
    """
    scored = reviews.filter("date is not null").select("id", "listing_id", "date").dropDuplicates(["id"]).join(
        scores.filter("score is not null").dropDuplicates(["review_id"]), F.col("id") == F.col("review_id"))
    months = scored.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("square"))
    series = months.groupBy("listing_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "total", "square"))).alias("months"))
    return series.mapInArrow(_breaks, "listing_id long, month date, reviews_before long, reviews_after long, level_before double, level_after double")
