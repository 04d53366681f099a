"""URL filter: a rule list decides first, a word-based classifier decides the rest.

Host names run words together.  A unigram model of the words on the pages
splits them again by the most probable segmentation, and a multinomial naive
Bayes model over the words of host and path, fitted to the URLs that the rules
decide, judges the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tables import join_common_apart, stored, utf8

#: Longest word that a host name is searched for: the most characters between two dots.
WORD_CHARS = 63
#: Scores with more evidence for blocking than this, in log odds, block.
BLOCK_ABOVE = 0.0
Rule = tuple[str, str, str]

_TAG = re.compile(rb"<(?:script|style)\b.*?</(?:script|style)>|<[^>]*>", re.S | re.I)
_WORD = re.compile(rb"[a-z0-9]+")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows ``://``, without query and fragment; both empty where there is none."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None)
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _page_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that could stand in a host name, counted per batch."""
    for batch in batches:
        counts: Counter = Counter()
        for page in utf8(batch.column("html")):
            counts.update(_WORD.findall(_TAG.sub(b" ", page or b"").lower()))
        words = {w.decode(): n for w, n in counts.items() if len(w) <= WORD_CHARS}
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])


def segment(name: str, words: dict[str, int], total: int) -> list[str]:
    """The most probable split of ``name`` into known words; unknown characters stand alone at a high price."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = [(best[end - 1][0] - log(total + 1) - log(1000), end - 1)]
        for start in range(max(0, end - WORD_CHARS), end):
            if n := words.get(name[start:end]):
                choices.append((best[start][0] + log(n / total), start))
        best.append(max(choices))
    ends, end = [], len(name)
    while end:
        ends.append((best[end][1], end))
        end = best[end][1]
    return [name[a:b] for a, b in reversed(ends)]


def _segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("name", "known", "total")), strict=True)
        split = [segment(name, {w["word"]: w["n"] for w in known or ()}, total or 1) for name, known, total in rows]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(split, pa.list_(pa.string()))], names=["name", "words"])


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``(name, words)``: distinct names split by the unigram counts ``(word, n)``.

    Each name is joined with the counts of its own substrings only, so the
    word list is never held whole anywhere.
    """
    total = words.agg(F.sum("n").cast("long")).scalar()
    starts = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WORD_CHARS), F.length("name") - i + 1)), lambda n: F.substring(F.col("name"), i, n)))
    pieces = names.filter("name != ''").select("name", F.explode(F.array_distinct(F.flatten(starts))).alias("word"))
    known = pieces.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return names.join(known, "name", "left").withColumn("total", total).mapInArrow(_segmented, "name string, words array<string>")


def _token_scores(units: DataFrame) -> DataFrame:
    """``(unit, score)``: log odds of blocking from the tokens of each host or path.

    ``units`` has the tokens and how many allowed and blocked pages carry them.
    """
    tokens = units.select("unit", "n_allow", "n_block", F.explode("tokens").alias("token"))
    counts = stored(tokens.groupBy("token").agg(F.sum("n_allow").alias("a"), F.sum("n_block").alias("b"), F.count("*").alias("n")), "tokens")
    total = counts.agg(F.struct(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count("*").alias("v"))).scalar()
    t = F.col("_total")
    weight = F.log((F.col("b") + 1) / (t["b"] + t["v"])) - F.log((F.col("a") + 1) / (t["a"] + t["v"]))
    weights = counts.withColumn("_total", total).select("token", "n", weight.alias("weight"))
    return join_common_apart(tokens.select("unit", "token"), weights, ["token"], "n").groupBy("unit").agg(F.sum("weight").alias("score"))


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every page.

    ``rules`` are ``(host, path, "allow" or "block")``; a rule fits its host and
    all subdomains where the path starts with the rule's, and the longest one
    wins.  Elsewhere ``rule`` is NULL and the classifier's score decides; it
    allows what it has no evidence on, such as URLs without a host.  Digits of
    a path count as one number.  NULL pages have no words; other columns are
    ignored.
    """
    host, path = split_url(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("_rule", matching_rule(rules))
    judged = stored(judged.select(
        "id", "host", "path", F.regexp_replace("path", "[0-9]+", "0").alias("shape"),
        F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("ruled")), "judged")
    words = stored(pages.select(F.col(html_col).alias("html")).mapInArrow(_page_words, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")

    allowed, blocked = (F.count(F.when(F.col("ruled") == v, 1)) for v in ("allow", "block"))
    counted = stored(judged.groupBy("host", "shape").agg(allowed.alias("n_allow"), blocked.alias("n_block")), "urls")
    sums = [F.sum(c).alias(c) for c in ("n_allow", "n_block")]
    hosts = counted.groupBy(F.col("host").alias("unit")).agg(*sums)
    names = hosts.select(F.explode(F.split("unit", r"\.")).alias("name")).distinct()
    split = segment_names(names, words)
    parts = hosts.select("unit", F.explode(F.split("unit", r"\.")).alias("name")).join(split, "name")
    host_words = parts.groupBy("unit").agg(F.flatten(F.collect_list("words")).alias("tokens"))
    paths = counted.groupBy(F.col("shape").alias("unit")).agg(*sums).withColumn(
        "tokens", F.transform(F.array_remove(F.split(F.lower("unit"), r"[^\p{L}\p{N}]+"), ""), lambda t: F.concat(F.lit("/"), t)))
    units = hosts.join(host_words, "unit").withColumn("unit", F.concat(F.lit("host "), "unit")).unionByName(
        paths.withColumn("unit", F.concat(F.lit("path "), "unit")))
    scores = stored(_token_scores(stored(units, "units")), "scores")

    def part(prefix: str, name: str, column: str) -> DataFrame:
        mine = scores.filter(F.col("unit").startswith(prefix))
        return mine.select(F.substring("unit", len(prefix) + 1, 2**31 - 1).alias(column), F.col("score").alias(name))

    score = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    return (
        judged.join(part("host ", "host_score", "host"), "host", "left").join(part("path ", "path_score", "shape"), "shape", "left")
        .select("id", "host", "path", "rule", F.coalesce("ruled", F.when(score > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"),
                score.alias("score"))
    )
