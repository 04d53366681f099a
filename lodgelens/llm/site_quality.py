"""Quality classifier that reads a document in the light of where it comes from.

A logistic model on the style of the text gives each document's evidence.  The
share of good documents of its site, shrunk towards the corpus, and of its
section within the site, shrunk towards the site, give the prior odds.  Both
together decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.llm.shrinkage import beta_prior
from lodgelens.llm.tables import stored, utf8

#: Labelled documents that the model is fitted on at most; an even sample by hash of the id.
TRAINING_DOCUMENTS = 20_000
#: Evidence and prior odds count at most this much, in log odds.
MOST_EVIDENCE, MOST_PRIOR = 12.0, 2.0

_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def style(text: bytes | None) -> list[float]:
    """Numbers that describe how a whole text is written, whatever it says."""
    text = text or b""
    words = text.split()
    n = max(len(words), 1)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(int(seen[65:91].sum() + seen[97:123].sum()), 1)
    lines = [line for line in text.split(b"\n") if line]
    return [
        *np.log1p(100 * seen[_MARKS] / n), seen[65:91].sum() / letters, seen[48:58].sum() / n, seen[10] / n,
        np.log1p(len(words)), (len(text) - seen[32] - seen[10]) / n, len(set(words)) / n, len(set(lines)) / max(len(lines), 1),
    ]


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _style(texts: pa.Array) -> pa.Array:
    return pa.array([style(text) for text in utf8(texts)], pa.list_(pa.float32()))


def fit_logistic(x: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic model on raw features."""
    center, scale = x.mean(0), x.std(0) + 1e-3
    z = np.column_stack([(x - center) / scale, np.ones(len(x))])
    ridge = np.diag([*np.full(x.shape[1], penalty), 1e-6])
    weights = np.zeros(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (good - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    raw = weights[:-1] / scale
    return np.append(raw, weights[-1] - raw @ center)


def _evidence(styled: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> Column:
    """Log odds of a good against a poor document, as the style alone tells; 0 without labels of both kinds."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good")).filter("good is not null")
    sample = styled.join(known, "id").select("id", "style", "good").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).toPandas()
    if sample["good"].nunique() < 2:
        return F.lit(0.0)
    good = (sample["good"].to_numpy() > 0).astype(float)
    weights = fit_logistic(np.stack(sample["style"].to_numpy()).astype(float), good)
    base = np.log(good.mean() / (1 - good.mean()))
    products = F.zip_with("style", F.array(*map(F.lit, weights[:-1].tolist())), lambda a, b: a * b)
    odds = F.aggregate(products, F.lit(float(weights[-1] - base)), lambda total, x: total + x)
    return F.greatest(F.lit(-MOST_EVIDENCE), F.least(F.lit(MOST_EVIDENCE), odds))


def _odds(p: Column) -> Column:
    return F.greatest(F.lit(-MOST_PRIOR), F.least(F.lit(MOST_PRIOR), F.log(p / (1 - p))))


def _site_rates(scored: DataFrame) -> DataFrame:
    """``(_site, _section, site_rate, section_rate)``: shares of good documents, shrunk level by level."""
    def share(rate: Column, prior: Column, weight: Column) -> Column:
        return (rate * F.col("n") + prior * weight) / (F.col("n") + weight)

    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sites = sites.withColumn("_prior", beta_prior(sites, "n", "good"))
    sites = sites.select(F.col("site").alias("_site"), share(F.col("good") / F.col("n"), F.col("_prior.rate"), F.col("_prior.weight")).alias("site_rate"))
    sections = sections.withColumn("_prior", beta_prior(sections, "n", "good")).join(sites, F.col("site").eqNullSafe(F.col("_site")))
    return stored(sections.select(
        F.col("site").alias("_site"), F.col("section").alias("_section"), "site_rate",
        share(F.col("good") / F.col("n"), F.col("site_rate"), F.col("_prior.weight")).alias("section_rate")), "rates")


def _judged(scored: DataFrame, rates: DataFrame) -> DataFrame:
    """``scored`` with the rates of its sites and sections, ``quality`` and ``kept``."""
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    quality = 1 / (1 + F.exp(-F.col("evidence") - _odds(F.col("section_rate"))))
    return (
        scored.join(rates, same, "left").drop("_site", "_section").withColumn("quality", quality)
        .withColumn("kept", (F.col("quality") >= 0.5) | (F.col("evidence") == 0))
    )


def _styled(docs: DataFrame, id_col: Column, text_col: str, site_col: str, section_col: str) -> DataFrame:
    return docs.select(
        id_col.alias("id"), F.col(site_col).cast("string").alias("site"), F.col(section_col).cast("string").alias("section"),
        _style(F.col(text_col)).alias("style"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    section_col: str = "lang", label_col: str = "quality",
) -> DataFrame:
    """``(id, site, section, evidence, site_rate, section_rate, quality, kept)`` for every document.

    ``labels`` holds ids and 0/1 labels of some documents; at most
    ``TRAINING_DOCUMENTS`` of them fit the model.  ``quality`` is the posterior
    probability of a good document; ``kept`` marks those at 0.5 or more and
    those whose own text says nothing either way.
    Documents without site or section share those of the others without one.  Without
    labels of both kinds every document is kept.  NULL texts count as empty;
    other columns are ignored.
    """
    styled = stored(_styled(docs, F.col(id_col), text_col, site_col, section_col), "styles")
    scored = stored(styled.withColumn("evidence", _evidence(styled, labels, id_col, label_col)).drop("style"), "evidence")
    return _judged(scored, _site_rates(scored))


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    section_col: str = "lang", label_col: str = "quality",
) -> DataFrame:
    """The documents classified as good, with all their columns; each row is judged by itself.

    The style of a text is cheap to measure, so a second pass measures it again
    beside the whole row.  Only the short table of rates is joined, and no text
    is shuffled.
    """
    styled = stored(_styled(docs, F.col(id_col), text_col, site_col, section_col), "styles")
    evidence = _evidence(styled, labels, id_col, label_col)
    rates = _site_rates(styled.withColumn("evidence", evidence))
    rows = _styled(docs, F.struct("*"), text_col, site_col, section_col).withColumn("evidence", evidence)
    return _judged(rows, rates).filter("kept").select("id.*")
