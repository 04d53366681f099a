"""Fill-in-the-middle texts, shared lines and prefix tries against plain versions over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgelens.llm import fill_middle, line_dedup, prefix_trie

COMMON = "  A line that MANY documents share \t"


@pytest.fixture(params=[3, 40])
def partitions(spark, request):
    """Few and many shuffle partitions: a common row then lies in one task, or in many."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


# Made-up texts, some with the marks of the format in them.
CUT_TEXTS = [None, "", "\n", "one line", "a\nb\r\n\nc", "é🙂\n漢字\n" * 9, "has <S> inside\nand more", "< P>\n<<M\n>", "x" * 50_000 + "\n", "end\n\n\n"]


def test_pieces_are_whole_lines_and_restore_the_text(spark):
    docs = spark.createDataFrame([(i % 40, t) for i, t in enumerate(CUT_TEXTS * 8)] + [(None, "no id\nhere\n")], "doc_id long, text string")
    cut = fill_middle.fill_in_middle(docs.withColumn("form", F.lit("clash")).withColumn("draw1", F.lit("clash")))
    rows = cut.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.id, r.back) for r in rows) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    for r in rows:
        assert r.n_units == len(re.findall(r"[^\n]*\n|[^\n]+", r.back))
        assert (r.form == "plain") == (not r.back or any(m in r.back for m in ("<P>", "<S>", "<M>")))
        if r.form != "plain":
            prefix, middle, suffix = r.back[: r.prefix_chars], r.back[r.prefix_chars :][: r.middle_chars], r.back[r.prefix_chars + r.middle_chars :]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
            assert all(not piece or not rest or piece.endswith("\n") for piece, rest in ((prefix, middle + suffix), (middle, suffix)))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_texts_left_as_they_are(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    forms = {r.form: r["count"] for r in fill_middle.fill_in_middle(docs, percent=30, suffix_first_percent=10).groupBy("form").count().collect()}
    assert 1300 < forms["plain"] < 1500 and 20 < forms["spm"] < 110


def plain_dedup(rows):
    """Kept text per row, by looking up the first document of every line."""
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    def order(i):
        return i is not None, i or 0

    first = {}
    for i, text in rows:
        for k in map(key, (text or "").split("\n")):
            first[k] = min(first.get(k, order(i)), order(i))
    return Counter((i, "\n".join(line for line in (text or "").split("\n") if len(key(line)) < 10 or first[key(line)] == order(i))) for i, text in rows)


def test_shared_lines_stay_in_the_first_document(spark, partitions):
    rng = random.Random(1)
    lines = ["short", "", "ÉCOLE été", "École été x", COMMON, COMMON.strip().lower(), *(f"line number {i:03d}" for i in range(60))]
    rows = [(i, "\n".join([*rng.choices(lines, k=rng.randrange(6)), COMMON])) for i in range(3, 700)]
    rows += [(None, COMMON), (None, "line number 007\nalone without id"), (5, "same id, other text\nline number 001"), (9, None), (10, ""), rows[50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("position", F.lit("clash")).withColumn("text_key", F.lit("clash"))
    kept = line_dedup.drop_shared_lines(docs, line_dedup.shared_line_bitmaps(docs)).collect()
    assert Counter((r.id, r.text) for r in kept) == plain_dedup(rows)
    assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) for r in kept if r.n_lines > r.n_dropped)


def test_no_documents_have_no_bitmaps(spark):
    assert line_dedup.shared_line_bitmaps(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_trie(conversations):
    """Every node by its sequence of turns, from all conversations at once."""
    said = [(i, tuple(((t[0] or "", t[1] or "") if t else ("", "")) for t in turns or ())) for i, turns in conversations]
    nodes = {turns[:d]: [] for _, turns in said for d in range(len(turns) + 1)}
    for i, turns in said:
        for d in range(len(turns) + 1):
            nodes[turns[:d]].append(i)
    below = {n: [m for m in nodes if m[: len(n)] == n] for n in nodes}
    parents = {m[:-1] for m in nodes if m}

    def least(n):
        return min((i for i in nodes[n] if i is not None), default=None)

    return Counter((
        least(n), len(n), least(n[:-1]) if n else None, len(nodes[n]), sum(m[:-1] == n for m in nodes if m),
        sum(m not in parents for m in below[n]), sum((len(nodes[m]) - 1) * len(m[-1][1]) for m in below[n] if m),
        tuple(sorted(i for i, turns in said if turns == n and i is not None))) for n in nodes)


def test_trie_equals_a_plain_one(spark, partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ROWS", 7)
    rng = random.Random(3)
    # Made-up turns; a third of the conversations are copies of one, and some have no turns.
    turns = [("user", "hi"), ("user", "é🙂"), ("assistant", "hi"), (None, None), ("u", "serhi"), None]
    rows = [(i, [turns[0], turns[2], turns[0]]) for i in range(100)]
    rows += [(i, rng.choices(turns, k=rng.randrange(5))) for i in range(100, 290)] + [(290, None), (5, [turns[1]]), (None, [turns[1]]), (None, [("x", "alone")])]
    rows.append((291, [("user", f"turn {i}") for i in range(300)]))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").withColumn("path", F.lit("clash"))
    nodes, shared = prefix_trie.prefix_trie(table)
    pieces = {}
    for r in sorted(shared.collect(), key=lambda r: (r.shard, r.piece)):
        pieces.setdefault(bytes(r.node), []).extend(r.ends)
    got = Counter((*r[1:8], tuple(pieces.get(bytes(r.node), ()) if r.node is not None else r.ends)) for r in nodes.collect())
    assert got == plain_trie(rows)
    digests = prefix_trie.with_ends_digest(nodes, shared)
    assert digests.filter("ends_sha256 is null").count() == 0 and digests.count() == sum(got.values())


def test_trie_of_nothing(spark):
    nodes, shared = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>"))
    assert nodes.count() == shared.count() == 0
