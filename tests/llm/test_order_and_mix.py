"""Random shards and source mixing."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgelens.llm import mixing, shuffle_shards


def test_shards_hold_every_record_once_in_a_fixed_random_order(spark):
    rows = [(i, f"text {i}" if i % 7 else None, "x") for i in range(1000)] + [(3, "text 3", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    out = shuffle_shards.shuffle_into_shards(docs, seed=4, bucket_bytes=5000).collect()
    assert sorted(map(repr, (tuple(r[:3]) for r in out))) == sorted(map(repr, rows))
    slots = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(16)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_shards.shuffle_into_shards(docs.repartition(5), seed=4, bucket_bytes=5000).collect()
    assert sorted(map(repr, out)) == sorted(map(repr, again))
    first = [r["doc_id"] for r in sorted(out, key=lambda r: (r["slot"], r["shard"])) if r["doc_id"] is not None]
    assert abs(sum(a < b for a, b in zip(first, first[1:])) - 500) < 100
    assert shuffle_shards.shuffle_into_shards(docs.limit(0)).count() == 0


def test_quotas_stop_at_twice_the_source():
    assert mixing.quotas([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.quotas([10, 1000], [3, 1], 1515) == pytest.approx([20, 1495])
    assert mixing.quotas([], [], 0) == []


def test_cheapest_flow_matches_all_choices():
    supply, members, wanted = [3, 2, 2], [[0], [0, 1], [1]], [6, 3]
    flow = mixing.cheapest_flow(supply, members, wanted)
    options = []
    for a, b0, b1, c in product(range(7), range(5), range(5), range(5)):
        if b0 + b1 <= 4 and a + b0 <= 6 and b1 + c <= 3:
            used = (a, b0 + b1, c)
            options.append((-(a + b0 + b1 + c), sum(max(0, u - s) for u, s in zip(used, supply)), used))
    best = min(options)
    assert sum(flow) == -best[0] and sum(max(0, u - s) for u, s in zip(flow, supply)) == best[1]


def test_choice_of_documents_closes_the_gap():
    rng = np.random.default_rng(2)
    for n in (0, 1, 5, 80):
        sizes = rng.integers(1, 3000, n)
        wanted = int(sizes.sum() // 2)
        copies = mixing.best_choice(sizes, wanted)
        missed = abs(int(sizes @ copies) - wanted)
        assert set(copies) <= {0, 1, 2}
        assert missed <= (0 if n in (0, 80) else sizes.min())


def test_overlapping_sources_meet_their_targets(spark):
    kinds = [["a"], ["b"], ["a", "b"], [None], None]
    rows = [(i, 1 + i % 9, kinds[i % 5], "clash") for i in range(2000)] + [(5, 0, ["a"], "clash"), (None, 3, ["b"], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, words long, topics array<string>, copies string")
    mixed, sources = mixing.mix_sources(docs, F.col("words"), F.col("topics"), ("doc_id",))
    out = mixed.collect()
    assert len(out) == len(rows) and max(r["copies"] for r in out) <= 2
    total = sum(r["size"] * r["copies"] for r in out)
    assert total == pytest.approx(sum(r["target"] for r in sources.collect()), abs=2)
    again, _ = mixing.mix_sources(docs.repartition(3), F.col("words"), F.col("topics"), ("doc_id",))
    assert sorted(map(repr, out)) == sorted(map(repr, again.collect()))
    repeated = mixing.repeat_documents(mixed)
    assert repeated.columns == docs.columns and repeated.count() == sum(r["copies"] for r in out)
    empty, _ = mixing.mix_sources(docs.limit(0), F.col("words"), F.col("topics"), ("doc_id",))
    assert empty.count() == 0


@pytest.mark.parametrize("n", [60, 3000])
def test_each_source_comes_within_a_hundredth_of_its_target(spark, n):
    # Made-up sizes from one word to thousands; one source holds a third of all documents.
    docs = spark.range(n).selectExpr("id doc_id", "cast(exp(rand(3) * 8) as long) + 1 words", "if(id % 3 = 0, 'hot', concat('s', id % 4)) source")
    mixed, sources = mixing.mix_sources(docs, F.col("words"), F.array("source"), ("doc_id",))
    taken = {r.source: r.taken for r in mixed.groupBy(F.col("sources")[0].alias("source")).agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    for r in sources.collect():
        assert taken[r.source] == pytest.approx(r.target, rel=0.01)


def test_documents_without_id_are_mixed_one_by_one(spark):
    docs = spark.range(40).selectExpr("cast(null as long) doc_id", "concat('one two three ', id) text", "'a' source")
    assert corpus_pipeline.source_mixing(spark, docs, "").count() == 60


def test_equal_records_spread_over_the_buckets(spark):
    records = spark.range(2000).selectExpr("if(id < 1000, 'same', string(id)) text")
    sharded = shuffle_shards.shuffle_into_shards(records, shards=1, bucket_bytes=4000)
    slots = [r.slot for r in sharded.filter("text = 'same'").collect()]
    assert len(set(slots)) == 1000 and max(slots) - min(slots) > 1800
    assert sharded.count() == 2000
