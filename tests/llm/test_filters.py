"""Quality rules, quality classifier and URL filter on small built rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgelens.llm import host_rules, site_quality, url_filter

WORDS = "[^\x20\x09-\x0D]+"
# Made-up texts for the tests: repeats, odd white space, symbols, nothing at all.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e f", "x " * 40, "Zeile eins\nZeile zwei\nZeile eins\n\n \n",
    "50% & <more> | #1 * $2", "é漢 字\u00a0x\u2003y z", "\x0bv\x0cw\r\nq", " ".join(f"w{i}" for i in range(5000)),
]


def measures(text):
    words = re.findall(WORDS, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if re.search(WORDS, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def documents(spark, rows, extra=""):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string" + extra)


def test_text_measures_match_a_plain_count(spark):
    docs = documents(spark, [(i, t, "s", "en") for i, t in enumerate(TEXTS)])
    got = {r["id"]: tuple(r[2:7]) for r in host_rules.measure_documents(docs, "doc_id", "text", "source").collect()}
    assert got == {i: measures(t) for i, t in enumerate(TEXTS)}


def test_a_bad_host_loses_its_sound_documents(spark):
    sound = " ".join(f"word{i}" for i in range(30))
    rows = [(i, sound if i % 20 == 0 else "too short", "bad", "en") for i in range(200)]
    rows += [(1000 + i, sound if i else "too short", "good", "en") for i in range(200)]
    rows += [(5000, sound, None, "en"), (None, sound, "good", None), (5000, sound, None, "en")]
    judged = host_rules.apply_quality_rules(documents(spark, rows).withColumn("kept", F.lit("clash")))
    got = {(r["host"], r["base_failed"]): r["kept"] for r in judged.collect()}
    assert judged.count() == len(rows)
    assert got == {("bad", False): False, ("bad", True): False, ("good", False): True, ("good", True): False, (None, False): True}
    assert host_rules.keep_sound_documents(documents(spark, rows)).count() == 199 + 3
    mixed = documents(spark, [(1, "too short", "s", "en"), (1, sound, "s", "en")]).withColumn("kept", F.lit("clash"))
    assert [tuple(r) for r in host_rules.keep_sound_documents(mixed).collect()] == [(1, sound, "s", "en", "clash")]


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert host_rules.apply_quality_rules(none).count() == 0
    assert site_quality.classify_quality(none, labels).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages, [("com", "/", "allow")]).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = site_quality.classify_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = judged.join(labels.filter("doc_id % 2 = 1"), F.col("id") == F.col("doc_id"))
    right = held_out.agg(F.avg((F.col("kept") == (labels["quality"] == 1)).cast("double"))).first()[0]
    assert right > 0.95
    assert judged.count() == docs.count()
    kept = site_quality.keep_good_documents(docs, labels.filter("doc_id % 2 = 0"))
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in judged.filter("kept").select("id").collect())


def test_without_both_labels_everything_stays(spark):
    docs = documents(spark, [(1, "fine text", None, None), (2, None, "s", "en"), (2, "again", "s", "en")])
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert site_quality.keep_good_documents(docs, labels).count() == 3


def test_names_split_into_the_likeliest_words():
    words = {"news": 50, "paper": 40, "newspaper": 1, "new": 60, "spa": 2, "per": 3}
    total = sum(words.values())

    def best(name):
        """Every split, scored in full."""
        splits = [[]] if not name else []
        for end in range(1, len(name) + 1):
            if name[:end] in words:
                splits += [[name[:end], *rest] for rest in best(name[end:])]
        return splits

    def odds(split):
        product = 1.0
        for w in split:
            product *= words[w] / total
        return product

    for name in ("newspaper", "newnews", "spapaper"):
        assert url_filter.segment(name, words, total) == max(best(name), key=odds)
    assert "".join(url_filter.segment("xnews9", words, total)) == "xnews9"


@pytest.mark.parametrize("url, host, path", [
    ("HTTP://User@WWW.Example.COM:80/A/b?c#d", "user@www.example.com:80", "/A/b"), ("x://h#f/g", "h", ""), ("//h/p", "", ""),
    (None, "", ""), ("a://b://c/d", "b:", "//c/d"), ("s://ÄB?q", "Äb", ""), ("s://h/a\nb", "h", "/a\nb"),
])
def test_url_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(*url_filter.split_url(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_longest_rule_wins_and_words_decide_the_rest(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/x/", "block"), ("www.shop.com", "/x/", "allow"), ("net", "/casino/", "block")]
    urls = ["a://shop.com/x/1", "a://www.shop.com/x/1", "a://m.shop.com/x/1", "a://ashop.com/x/", "a://shop.com",
            *[f"a://luckydice{i}.net/casino/{i}" for i in range(9)], "a://luckydice.org/casino/5", "a://shop.org/x/2", None]
    pages = spark.createDataFrame([(i, u, "<p>lucky dice shop</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["id"]: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [got[i]["rule"] for i in range(5)] == ["shop.com/x/", "www.shop.com/x/", "shop.com/x/", "com/", None]
    assert [got[i]["verdict"] for i in range(4)] == ["block", "allow", "block", "allow"]
    assert got[14]["verdict"] == "block" and got[14]["rule"] is None
    assert len(got) == len(urls) and got[16]["host"] == ""


def test_long_page_words_are_found_in_host_names(spark):
    word = "internationalisierungen"
    pages = spark.createDataFrame([(f"<p>{word} hotel</p>",)], "html string")
    words = pages.mapInArrow(url_filter._page_words, "word string, n long")
    split = url_filter.segment_names(spark.createDataFrame([(word + "hotel",)], "name string"), words)
    assert split.first().words == [word, "hotel"]
