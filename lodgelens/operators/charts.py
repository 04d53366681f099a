"""The data behind each market chart, as tables rather than figures.

Histograms bin rows with a built-in expression against bounds held in a
scalar subquery, then count per bin with partial aggregation; the bin frame
(a fixed number of rows) is joined to the counts so empty bins appear.  The
density curve reduces prices to distinct values with counts before
evaluating the kernel on a fixed grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.stats import histogram_bin
from lodgelens.operators.price import PRICE_TIERS

#: Default cap on prices shown in price charts.
MAX_CHART_PRICE = 500.0
#: Default number of histogram bins.
HISTOGRAM_BINS = 50
#: Points on the density curve.
DENSITY_POINTS = 200
#: Cap on review counts in the reviews-against-price scatter.
MAX_CHART_REVIEWS = 200


def histogram(values: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of one column: ``bin, bin_start, bin_end, count``.

    Bounds are the minimum and maximum (widened by 0.5 either way when they
    are equal).  Bin ``i`` holds ``lo + i*w <= x < lo + (i+1)*w`` and the last
    bin also holds the maximum.  Empty bins are kept; no rows when there are
    no values.
    """
    x = F.col(column)
    present = values.filter(x.isNotNull() & ~F.isnan(x)).select(x.cast("double").alias("_x"))
    summary = present.agg(F.min("_x").alias("lo0"), F.max("_x").alias("hi0"), F.count("_x").alias("n"))
    same = F.col("lo0") == F.col("hi0")
    lo = F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    bounds = summary.select(F.struct(lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("w")).alias("b")).scalar()
    # Bound to one column so the subquery is planned and run once.
    binned = present.withColumn("_b", bounds).select(
        histogram_bin(F.col("_x"), F.col("_b.lo"), F.col("_b.w"), bins).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = summary.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.struct(lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("w")).alias("b"),
    )
    # Both sides hold at most `bins` rows.
    joined = frame.join(F.broadcast(counts), "bin", "left")
    lo_c, w_c = F.col("b.lo"), F.col("b.w")
    return joined.select(
        F.col("bin").cast("int").alias("bin"),
        (lo_c + F.col("bin").cast("double") * w_c).alias("bin_start"),
        (lo_c + (F.col("bin") + 1).cast("double") * w_c).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def price_histogram(df: DataFrame, max_price: float = MAX_CHART_PRICE, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of prices up to ``max_price`` with the capped mean and median on every row."""
    capped = df.filter(F.col("price") <= max_price).select("price")
    center = capped.select(
        F.struct(F.avg("price").alias("m"), F.percentile(F.col("price"), F.lit(0.5)).alias("med")).alias("c")
    ).scalar()
    hist = histogram(capped, "price", bins).withColumn("_c", center)
    return hist.select(
        "bin", "bin_start", "bin_end", "count", F.col("_c.m").alias("mean_price"), F.col("_c.med").alias("median_price")
    )


def availability_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of ``availability_365`` over all rows, uncapped."""
    return histogram(df.select("availability_365"), "availability_365", bins)


def density_curve(
    df: DataFrame, max_price: float = MAX_CHART_PRICE, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Gaussian kernel density of capped prices, on the histogram's count scale.

    Bandwidth ``h = std * n^(-1/5)``; ``points`` evenly spaced positions from
    the minimum to the maximum; each density is scaled by ``n * w`` with ``w``
    the histogram bin width.  No rows when all values are equal or ``n < 2``.
    """
    capped = df.filter(F.col("price") <= max_price).select(F.col("price").alias("x"))
    st = capped.select(
        F.struct(
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.count("x").alias("n"),
            F.stddev_samp("x").alias("sd"),
        ).alias("s")
    ).scalar()
    distinct = capped.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Bound to one column so the subquery is planned and run once.
    with_st = distinct.withColumn("_s", st).filter(
        (F.col("_s.n") >= 2) & (F.col("_s.hi") > F.col("_s.lo")) & (F.col("_s.sd") > 0)
    )
    lo, hi, n, sd = (F.col(f"_s.{f}") for f in ("lo", "hi", "n", "sd"))
    grid = with_st.select(
        "x",
        "c",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
        (sd * F.pow(n.cast("double"), F.lit(-0.2))).alias("h"),
        ((hi - lo) / F.lit(float(points - 1))).alias("step"),
        ((hi - lo) / F.lit(float(bins))).alias("w"),
        lo.alias("lo"),
    )
    t = F.col("lo") + F.col("k").cast("double") * F.col("step")
    z = (t - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / F.lit(2.0))
    sums = grid.groupBy("k").agg(
        F.sum(kernel).alias("s"), F.first("lo").alias("lo"), F.first("step").alias("step"),
        F.first("w").alias("w"), F.first("h").alias("h"),
    )
    return sums.select(
        F.col("k").cast("int").alias("k"),
        (F.col("lo") + F.col("k").cast("double") * F.col("step")).alias("x"),
        (F.col("w") / F.col("h") * F.col("s") / F.lit(math.sqrt(2 * math.pi))).alias("density"),
    )


def neighborhood_price_bars(df: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` neighbourhoods by mean price; ``bar`` 1 is the highest.

    Equal means are ordered by name for both the cut and the bar order.
    """
    means = (
        df.filter(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .agg(F.avg("price").alias("avg_price"))
        .filter(F.col("avg_price").isNotNull())
    )
    order = [F.round("avg_price", 9).desc(), F.asc("neighbourhood")]
    top = means.orderBy(*order).limit(top_n)
    return top.select("neighbourhood", "avg_price", F.row_number().over(Window.orderBy(*order)).cast("int").alias("bar"))


def room_type_box_stats(df: DataFrame, max_price: float = MAX_CHART_PRICE) -> DataFrame:
    """Box plot statistics per room type over prices up to ``max_price``.

    Quartiles interpolate linearly; whiskers are the furthest prices within
    1.5 IQR of the quartiles; outliers are the prices beyond them.
    """
    vals = df.filter(F.col("room_type").isNotNull() & (F.col("price") <= max_price)).select("room_type", "price")
    fractions = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quart = vals.groupBy("room_type").agg(
        F.percentile(F.col("price"), fractions).alias("q"), F.count("price").alias("count")
    )
    quart = quart.select(
        "room_type",
        "count",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        "room_type",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("low_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("high_fence"),
    )
    price = F.col("price")
    inside = (price >= F.col("low_fence")) & (price <= F.col("high_fence"))
    whiskers = (
        vals.join(fences, "room_type")
        .groupBy("room_type")
        .agg(
            F.min(F.when(price >= F.col("low_fence"), price)).alias("whisker_low"),
            F.max(F.when(price <= F.col("high_fence"), price)).alias("whisker_high"),
            F.count(F.when(~inside, F.lit(1))).alias("outlier_count"),
        )
    )
    return quart.join(whiskers, "room_type").select(
        "room_type", "count", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count"
    )


def price_map_points(df: DataFrame, max_price: float = MAX_CHART_PRICE) -> DataFrame:
    """Location and price of every row priced at most ``max_price``."""
    return df.filter(F.col("price") <= max_price).select("id", "longitude", "latitude", "price")


def reviews_vs_price(df: DataFrame, max_price: float = MAX_CHART_PRICE, max_reviews: int = MAX_CHART_REVIEWS) -> DataFrame:
    """Review count against price by room type, for capped prices and review counts."""
    return df.filter((F.col("price") <= max_price) & (F.col("number_of_reviews") <= max_reviews)).select(
        "id", "number_of_reviews", "price", "room_type"
    )


def price_category_counts(df: DataFrame) -> DataFrame:
    """Rows per price tier present, with the tier's position in tier order."""
    tiers = F.array(*[F.lit(t) for t in PRICE_TIERS])
    return (
        df.filter(F.col("price_category").isNotNull())
        .groupBy("price_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("tier_order", F.array_position(tiers, F.col("price_category")).cast("int"))
        .orderBy("tier_order")
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.  Bins are
# assigned by a range join against the bin edges (the definition itself).


def _histogram_sql(values_sql: str, extra_stats: str = "", extra_columns: str = "") -> str:
    return f"""
SELECT CAST(g.i AS INTEGER) AS bin, b.lo + g.i * b.w AS bin_start, b.lo + (g.i + 1) * b.w AS bin_end,
       CAST(count(v.x) AS BIGINT) AS count{extra_columns}
FROM (
    SELECT lo, hi, (hi - lo) / 50.0 AS w, n{extra_stats}
    FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                 CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
                 count(x) AS n, avg(x) AS mean_x, quantile_cont(x, 0.5) AS median_x
          FROM ({values_sql}) WHERE x IS NOT NULL)
) b
CROSS JOIN generate_series(0, 49) g(i)
LEFT JOIN ({values_sql}) v
  ON v.x >= b.lo + g.i * b.w AND (v.x < b.lo + (g.i + 1) * b.w OR (g.i = 49 AND v.x <= b.hi))
WHERE b.n > 0
GROUP BY ALL"""


PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT price AS x FROM enriched_listings WHERE price <= 500",
    extra_stats=", mean_x, median_x",
    extra_columns=", b.mean_x AS mean_price, b.median_x AS median_price",
)
AVAILABILITY_HISTOGRAM_SQL = _histogram_sql("SELECT CAST(availability_365 AS DOUBLE) AS x FROM enriched_listings")
DENSITY_CURVE_SQL = """
SELECT CAST(g.k AS INTEGER) AS k, s.lo + g.k * s.step AS x,
       s.w / s.h * sum(exp(-pow((s.lo + g.k * s.step - v.price) / s.h, 2) / 2)) / sqrt(2 * pi()) AS density
FROM (
    SELECT lo, hi, n, (hi - lo) / 199.0 AS step, (hi - lo) / 50.0 AS w, sd * pow(n, -0.2) AS h
    FROM (SELECT min(price) AS lo, max(price) AS hi, count(price) AS n, stddev_samp(price) AS sd
          FROM enriched_listings WHERE price <= 500)
) s
CROSS JOIN generate_series(0, 199) g(k)
JOIN enriched_listings v ON v.price <= 500
WHERE s.n >= 2 AND s.hi > s.lo
GROUP BY g.k, s.lo, s.step, s.w, s.h"""
NEIGHBORHOOD_PRICE_BARS_SQL = """
SELECT neighbourhood, avg_price, CAST(bar AS INTEGER) AS bar FROM (
    SELECT neighbourhood, avg_price, row_number() OVER (ORDER BY round(avg_price, 9) DESC, neighbourhood) AS bar
    FROM (SELECT neighbourhood, avg(price) AS avg_price FROM enriched_listings WHERE neighbourhood IS NOT NULL
          GROUP BY neighbourhood HAVING avg(price) IS NOT NULL)
) WHERE bar <= 15"""
ROOM_TYPE_BOX_STATS_SQL = """
SELECT q.room_type, q.count, q.q1, q.median, q.q3,
       min(v.price) FILTER (WHERE v.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.price) FILTER (WHERE v.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.price < q.q1 - 1.5 * (q.q3 - q.q1) OR v.price > q.q3 + 1.5 * (q.q3 - q.q1))
           AS outlier_count
FROM (SELECT room_type, count(price) AS count, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3
      FROM enriched_listings WHERE room_type IS NOT NULL AND price <= 500 GROUP BY room_type) q
JOIN enriched_listings v ON v.room_type = q.room_type AND v.price <= 500
GROUP BY q.room_type, q.count, q.q1, q.median, q.q3"""
PRICE_MAP_POINTS_SQL = "SELECT id, longitude, latitude, price FROM enriched_listings WHERE price <= 500"
REVIEWS_VS_PRICE_SQL = (
    "SELECT id, number_of_reviews, price, room_type FROM enriched_listings WHERE price <= 500 AND number_of_reviews <= 200"
)
PRICE_CATEGORY_COUNTS_SQL = """
SELECT price_category, count(*) AS count,
       CAST(CASE price_category WHEN 'Budget' THEN 1 WHEN 'Mid-Range' THEN 2 WHEN 'Premium' THEN 3
            WHEN 'Luxury' THEN 4 END AS INTEGER) AS tier_order
FROM enriched_listings WHERE price_category IS NOT NULL GROUP BY price_category"""
