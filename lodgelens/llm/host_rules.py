"""Quality rules with host verdicts: a host whose documents mostly fail loses all of them.

Per document, Spark SQL expressions measure the whole text.  Rule failures are
then counted by host, each host's failure rate is shrunk towards the corpus by
a beta prior fitted to the spread between hosts, and the verdict on the host is
joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.shrinkage import beta_prior
from lodgelens.llm.tables import let, stored

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Limits of the rules that count towards the host's rate only.
MAX_SYMBOLS_PER_WORD = 0.1
MEAN_WORD_CHARS = (2, 12)
MAX_DUPLICATE_LINES = 0.3
#: A host is rejected when its failure rate surely exceeds this share.
MAX_HOST_RATE = 0.5


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice in the text."""
    def starts(windows: Column) -> Column:
        """Ordered starts of the repeated windows: equal hashes are neighbours once sorted."""
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(begin: Column) -> Column:
        """Words under the windows, each counted once where windows overlap."""
        reach = F.transform(begin, lambda b, k: F.least(F.coalesce(F.get(begin, k + 1) - b, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(starts(w), covered))))


def measure_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``(id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed)``.

    A NULL text counts as an empty one.  ``base_failed`` marks texts that are
    too short or repeat themselves; ``failed`` adds the milder rules on
    symbols, word length and repeated lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("_text")).withColumn(
        "_words", F.array_remove(F.split("_text", SPACE + "+"), "")
    )
    counted = split.select(
        "id", "host",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.split("_text", "\n")).alias("_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    mild = (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("word_chars") < MEAN_WORD_CHARS[0] * F.col("n_words"))
        | (F.col("word_chars") > MEAN_WORD_CHARS[1] * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("_lines"))
    )
    return counted.withColumns({"base_failed": base, "failed": base | mild}).drop("_lines")


def judge_hosts(measured: DataFrame) -> DataFrame:
    """``(host, n_docs, host_rate, host_rejected)`` from the documents' ``failed`` flags.

    A host is rejected only when the posterior mean less two standard
    deviations exceeds the limit, so a few bad documents never condemn a small
    host.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("bad"))
    hosts = hosts.withColumn("_prior", beta_prior(hosts, "n_docs", "bad"))
    n, bad = F.col("n_docs"), F.col("bad")
    a = bad + F.col("_prior.rate") * F.col("_prior.weight")
    mass = n + F.col("_prior.weight")
    mean = a / mass
    sure = mean - 2 * F.sqrt(mean * (1 - mean) / (mass + 1)) > MAX_HOST_RATE
    return hosts.select("host", "n_docs", mean.alias("host_rate"), sure.alias("host_rejected"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure every document, judge the hosts and join their verdicts back.

    Returns one row per input row: ``id``, ``host``, the measures,
    ``base_failed``, ``host_rate``, ``host_rejected`` and ``kept`` (false when
    the document or its host fails).  Documents without a host form a host of
    their own.  An empty table gives an empty result; other columns are
    ignored.
    """
    measured = stored(measure_documents(docs, id_col, text_col, host_col), "measured")
    hosts = stored(judge_hosts(measured), "hosts").withColumnRenamed("host", "_host")
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host", "n_docs")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def keep_sound_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with all their columns; each row is judged by itself.

    Whole rows are stored with their measures, so that only the short table of
    hosts is joined and no text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    return apply_quality_rules(rows, "row", "text", "host").filter("kept").select("id.*")
