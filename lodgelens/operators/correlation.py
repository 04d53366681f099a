"""Pairwise Pearson correlation between numeric listing columns.

Each feature pair uses only the rows where both values are present.  Every
task multiplies its rows' feature matrix with itself and hands on one small row
of sums per pair, so rows are never multiplied by the number of pairs.  Values
are taken relative to their column's mean, which keeps the sums exact enough
for large identifiers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.cleaning import numeric_columns
from lodgelens.schemas import NON_FEATURE_COLUMNS

#: Minimum absolute correlation for a column to count as a price factor.
FACTOR_THRESHOLD = 0.1


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than identifiers and coordinates."""
    return [c for c in numeric_columns(df) if c not in NON_FEATURE_COLUMNS]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _pair_sums(first: np.ndarray, second: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function from feature rows to the sums of each column pair over the rows that have both."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(_SUMS), len(first)))
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            there = (~np.isnan(values)).astype(float)
            values = np.where(there > 0, values, 0.0)
            alone, squares, both = values.T @ there, (values * values).T @ there, values.T @ values
            total += [(there.T @ there)[first, second], alone[first, second], alone[second, first],
                      squares[first, second], squares[second, first], both[first, second]]
        pair = pa.array(np.arange(1, len(first) + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([pair, *map(pa.array, total)], names=["pair", *_SUMS])

    return summed


def _pairwise(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Correlation of each listed column pair over rows where both are present."""
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    values = {f"c{i}": F.col(_quoted(c)).cast("double") for i, c in enumerate(columns)}
    means = df.agg(F.struct(*(F.avg(value).alias(c) for c, value in values.items()))).scalar()
    centred = df.withColumn("_means", means).select(*((value - F.col(f"_means.{c}")).alias(c) for c, value in values.items()))
    first, second = (np.array([columns.index(pair[k]) for pair in pairs]) for k in (0, 1))
    parts = centred.mapInArrow(_pair_sums(first, second), "pair int, " + ", ".join(f"{c} double" for c in _SUMS))
    n, x, y, xx, yy, xy = map(F.col, _SUMS)
    # Sums of squares that are nothing but rounding come from equal values.
    sxx, syy = (F.when(square - F.try_divide(total * total, n) > 1e-12 * square, square - total * total / n) for total, square in ((x, xx), (y, yy)))
    moments = parts.groupBy("pair").agg(*(F.sum(c).alias(c) for c in _SUMS))
    corr = F.when(n >= 2, (xy - x * y / n) / F.sqrt(sxx * syy))
    bounded = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    moments = moments.filter("n > 0").select("pair", bounded.alias("corr"))
    name_a = F.array(*[F.lit(a) for a, _ in pairs])
    name_b = F.array(*[F.lit(b) for _, b in pairs])
    # Every pair gets a row, also when no row has both values; both sides
    # hold one row per pair.
    frame = df.sparkSession.range(1, len(pairs) + 1).select(F.col("id").cast("int").alias("pair"))
    return frame.join(F.broadcast(moments), "pair", "left").select(
        F.element_at(name_a, F.col("pair")).alias("feature_a"),
        F.element_at(name_b, F.col("pair")).alias("feature_b"),
        "corr",
    )


def correlation_matrix(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Long-form correlation matrix: one row per ordered feature pair, diagonal included.

    NULL where fewer than two rows have both values or either has zero
    variance on them.  Each unordered pair is computed once and mirrored.
    """
    feats = features if features is not None else feature_columns(df)
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    upper = _pairwise(df, pairs)
    forward = F.struct(F.col("feature_a"), F.col("feature_b"), F.col("corr"))
    backward = F.struct(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), F.col("corr"))
    # Mirror each unordered pair in place; the diagonal is emitted once.
    both = F.when(F.col("feature_a") == F.col("feature_b"), F.array(forward)).otherwise(F.array(forward, backward))
    return upper.select(F.inline(both))


def price_factors(df: DataFrame, target: str = "price", threshold: float = FACTOR_THRESHOLD) -> DataFrame:
    """Features whose correlation with price exceeds the threshold in size, strongest first.

    Only the pairs with the target are computed, not the whole matrix.
    """
    feats = [c for c in feature_columns(df) if c != target]
    corr = _pairwise(df, [(f, target) for f in feats])
    return (
        corr.filter(F.col("corr").isNotNull() & (F.abs("corr") > threshold))
        .select(F.col("feature_a").alias("factor"), F.col("corr").alias("correlation"))
        .orderBy(F.abs("correlation").desc(), F.asc("factor"))
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.

#: Numeric columns of the enriched listings that enter the correlation matrix.
ENRICHED_FEATURES = (
    "scrape_id", "zipcode", "accommodates", "bathrooms", "bedrooms", "beds", "price", "minimum_nights",
    "maximum_nights", "availability_365", "number_of_reviews", "review_scores_rating", "price_per_person",
    "price_zscore", "log_price", "occupancy_rate", "avg_calendar_price", "calendar_days", "summer_occupancy",
    "winter_occupancy", "monthly_revenue_potential", "review_count", "review_frequency", "neighborhood_avg_price",
    "neighborhood_median_price", "neighborhood_price_std", "neighborhood_price_count",
    "neighborhood_listing_count", "neighborhood_rank", "price_vs_neighborhood",
)

_FEATURE_VALUES = ", ".join(f"('{f}')" for f in ENRICHED_FEATURES)
_LONG_SQL = (
    "UNPIVOT (SELECT row_number() OVER () AS rid, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in ENRICHED_FEATURES)
    + " FROM enriched_listings) ON "
    + ", ".join(ENRICHED_FEATURES)
    + " INTO NAME feature VALUE v"
)
CORRELATION_MATRIX_SQL = f"""
SELECT fa.f AS feature_a, fb.f AS feature_b, c.corr
FROM (VALUES {_FEATURE_VALUES}) fa(f)
CROSS JOIN (VALUES {_FEATURE_VALUES}) fb(f)
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS corr
    FROM ({_LONG_SQL}) a JOIN ({_LONG_SQL}) b ON a.rid = b.rid
    GROUP BY a.feature, b.feature
) c ON c.feature_a = fa.f AND c.feature_b = fb.f"""
PRICE_FACTORS_SQL = f"""
SELECT feature_a AS factor, corr AS correlation FROM ({CORRELATION_MATRIX_SQL})
WHERE feature_b = 'price' AND feature_a <> 'price' AND corr IS NOT NULL AND abs(corr) > 0.1
ORDER BY abs(corr) DESC, factor"""
