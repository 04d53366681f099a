"""Rating levels, amenity bundles and the joined review stream against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lodgelens import schemas
from lodgelens.operators import breaks, bundles
from lodgelens.streaming import aggregates


def best_levels(months):
    """Starts of the cheapest levels among all divisions of some months of scores."""
    scores = [s for month in months for s in month]
    if len(scores) < 2:
        return [0]
    found = []
    for k in range(len(months)):
        for cuts in combinations(range(1, len(months)), k):
            ends = [0, *cuts, len(months)]
            levels = [[s for month in months[a:b] for s in month] for a, b in zip(ends, ends[1:])]
            if k == 0 or min(map(len, levels)) >= 5:
                cost = sum(np.var(level) * len(level) for level in levels) + 2 * np.var(scores, ddof=1) * math.log(len(scores)) * k
                found.append((round(cost, 7), k, [0, *cuts]))
    return min(found)[2]


def test_levels_are_the_cheapest():
    rng = random.Random(4)
    seen = Counter()
    for _ in range(300):
        level, months = 5, []
        for _ in range(rng.randrange(1, 9)):
            level = rng.choice([level, level, level, 1, 3, 5])
            months.append([max(1, level - (rng.random() < 0.2)) for _ in range(rng.randrange(1, 7))])
        sums = (np.array([f(m) for m in months]) for f in (len, sum, lambda m: sum(s * s for s in m)))
        starts = breaks.level_starts(*sums)
        assert starts == best_levels(months), months
        seen[len(starts)] += 1
    assert seen[1] > 20 and seen[2] > 20 and seen[3] > 5


def test_a_change_of_host_is_found_and_constant_ratings_have_none(spark):
    # Invented listings: 1 falls from 5 to 2 in July, 2 stays at 4, 3 has too few scores.
    rows = [(1, 100 + i, dt.date(2015, 1 + i // 3, 5), 5 if i < 18 else 2) for i in range(36)]
    rows += [(2, 200 + i, dt.date(2015, 1 + i % 12, 5), 4) for i in range(30)] + [(3, 300 + i, dt.date(2015, 1 + i, 5), 1 + i) for i in range(4)]
    reviews = spark.createDataFrame([r[:3] for r in rows] * 2 + [(1, 999, None)], "listing_id long, id long, date date")
    scores = spark.createDataFrame([(r[1], r[3]) for r in rows] * 2 + [(999, 1), (100, 5), (12345, 1)], "review_id long, score long")
    assert [tuple(r) for r in breaks.rating_breaks(reviews, scores).collect()] == [(1, dt.date(2015, 7, 1), 18, 18, 5.0, 2.0)]


def test_bundles_match_a_count_of_all_sets(spark):
    rng = random.Random(6)
    things = ["Gym", "Hot Tub", "TV", "Iron", "Désk"]
    rows = [(rng.choice("ab"), "r", float(rng.randrange(50, 90)), [t for t in things if rng.random() < 0.45]) for _ in range(150)]
    table = spark.createDataFrame([(n, r, p, "{" + ",".join(f'"{i}"' for i in items) + "}") for n, r, p, items in rows] + [("a", "r", 60.0, None)],
                                  "neighbourhood string, room_type string, price double, amenities string")
    rows.append(("a", "r", 60.0, []))

    def premium(wanted):
        differences = []
        for group in "ab":
            with_, without = ([p for n, _, p, items in rows if n == group and (set(wanted) <= set(items)) == held] for held in (True, False))
            if with_ and without:
                differences += [np.mean(with_) - np.mean(without)] * len(with_)
        return np.mean(differences) if differences else None

    expected = {}
    for size in range(2, 6):
        for wanted in combinations(sorted(things), size):
            n = sum(set(wanted) <= set(items) for *_, items in rows)
            if 20 * n >= len(rows):
                chance = math.prod(sum(t in items for *_, items in rows) / len(rows) for t in wanted)
                expected["{" + ",".join(f'"{t}"' for t in wanted) + "}"] = pytest.approx(
                    (size, n, n / len(rows) / chance, premium(wanted), premium(wanted) - max(premium([t]) for t in wanted)))
    got = {r.bundle: tuple(r)[1:] for r in bundles.amenity_bundles(table).collect()}
    assert len(got) > 10 and got == expected


def test_reviews_and_scores_meet_in_any_order_and_after_restarts(spark, tmp_path):
    reviews = [(7, i, dt.date(2015, 1, 1) if i % 5 else None, 70 + i, "x", "y") for i in range(20)]
    scores = [(i, 1 + i % 5 if i % 7 else None) for i in range(5, 30)]

    def arrive(kind, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / kind))

    def joined():
        return sorted(map(repr, aggregates.scored_review_stream(spark, str(tmp_path / "r"), str(tmp_path / "s"), str(tmp_path / "w")).collect()))

    arrive("s", scores[10:] + scores[12:14], schemas.REVIEW_SCORES)
    arrive("r", reviews[:12], schemas.REVIEWS)
    assert joined() == []
    arrive("s", scores[:12], schemas.REVIEW_SCORES)
    arrive("r", reviews[10:] + reviews[:3], schemas.REVIEWS)
    joined()
    got = aggregates.scored_review_stream(spark, str(tmp_path / "r"), str(tmp_path / "s"), str(tmp_path / "w")).collect()
    known = dict(scores)
    assert Counter(map(tuple, got)) == Counter((r[1], r[0], r[2], r[3], known[r[1]]) for r in reviews if known.get(r[1]))
