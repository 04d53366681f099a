"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np

from lodgelens.llm import near_text, near_vectors
from lodgelens.llm.components import connected_components


def components(ids, linked):
    """Smallest reachable id by repeated search, for small inputs."""
    found = {}
    for start in sorted(ids):
        queue = [start]
        while queue:
            x = queue.pop()
            if x not in found:
                found[x] = start
                queue += [y for y in ids if y not in found and linked(x, y)]
    return found


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(n)] for n in (6, 40, 150, 600)]
    # Made-up copies with more and more words changed, as well as odd rows.
    texts = [None, "", "  \n", "Short One", "short one", "short", "ÄB c", "äb c"]
    for words in base:
        for changes in (0, 0, 1, 2, 3, 5, 8, 13):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).title())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rep int")
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both)

    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_text.group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in components(sets, linked).items()}
    assert near_text.keep_one_of_each_group(docs).count() == len({c for _, c, _ in got.values()})


def test_rows_without_id_or_rows_at_all(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None), (4, "a b c")], "doc_id long, text string")
    rows = sorted((str(r["id"]), str(r["component_id"]), r["kept"]) for r in near_text.group_near_duplicates(docs).collect())
    assert rows == [("4", "4", True), ("4", "4", True), ("None", "4", False), ("None", "None", True)]
    assert near_text.group_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for size in (20, 300, 2000):
        a, b = pool[:size], pool[size // 5 : size + size // 5]
        x, y = (near_text.sketch(np.unique(s), 1024)[None] for s in (a, b))
        estimate = near_text.estimated_similarity(x, y, np.array([size]), np.array([size]))[0]
        assert abs(estimate - 2 / 3) < 0.1


def test_long_paths_and_stars_connect(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201), (None, 5)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 140)} | {(200, 200), (201, 200)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 16))
    vectors = [(centers[i % 6] + rng.normal(size=16) * 0.09 * (i % 4)).tolist() for i in range(240)] + [[0.0] * 16, None, [1.0, None], [float("nan")] * 16]
    vectors += [vectors[5], [2 * x for x in vectors[5]], [1.0]]
    labels = [i % 2 if i % 17 else None for i in range(len(vectors))]
    rows = [(i, v, l) for i, (v, l) in enumerate(zip(vectors, labels))]

    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        padded = np.zeros(16)
        padded[: len(v)] = v
        return padded / np.linalg.norm(padded)

    units = [unit(v) if l is not None else None for _, v, l in rows]

    def linked(a, b):
        return a != b and units[a] is not None and units[b] is not None and labels[a] == labels[b] and units[a] @ units[b] >= 0.98

    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vectors.group_near_vectors(df).collect()}
    reach = components(range(len(rows)), linked)
    assert got == {i: (sum(linked(i, j) for j in range(len(rows))), reach[i]) for i in range(len(rows))}
    assert near_vectors.group_near_vectors(df.limit(0)).count() == 0


def test_each_row_is_kept_or_dropped_by_itself(spark):
    # Made-up texts: three of forty words, and one that differs from the first in its last word.
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (1, two), (None, one + "x"), (None, two), (None, three)]
    kept = near_text.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text[0] for r in kept.collect()) == ["a", "b", "c"]


def test_split_vector_lists_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(40, 8))
    rows = [(i, (centers[i % 40] + rng.normal(size=8) * 0.05).tolist(), 1) for i in range(600)]
    units = np.array([v / np.linalg.norm(v) for v in (np.array(r[1]) for r in rows)])
    expected = {i: int(n) - 1 for i, n in enumerate((units @ units.T >= 0.98).sum(1))}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block, per_list in ((7, 10_000), (50, 5)):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        monkeypatch.setattr(near_vectors, "VECTORS_PER_LIST", per_list)
        assert {r.id: r.n_links for r in near_vectors.group_near_vectors(df).select("id", "n_links").collect()} == expected
