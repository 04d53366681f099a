"""Competitive positioning: price percentiles, labels, advice and comparable listings.

A comparable of a probe ``(neighbourhood, room_type, price)`` is any listing
row in the same neighbourhood, or whose room type contains a case-insensitive
regular-expression match of the probe's room type.  The OR condition would
force a nested-loop join of probes against listings.  Instead:

* patterns are matched against the *distinct* room types only (a small
  categorical), giving a pattern-to-room-type table;
* listing rows are reduced to counts per ``(neighbourhood, room_type, price)``;
* a probe's comparable prices are a distribution that all probes of a pattern
  share, plus the other listings of its neighbourhood.

Counts, means, exact medians and percentile ranks all come from those weighted
rows; no probe is ever paired with individual listing rows or with all prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.formatting import whole_number_text
from lodgelens.operators.cleaning import row_keys
from lodgelens.session import ensure_checkpoint_dir

#: Market position labels by price percentile: upper bounds (inclusive) and labels.
POSITION_LABELS = (
    (25, "Budget (Bottom 25%)"),
    (50, "Below Average"),
    (75, "Above Average"),
)
TOP_POSITION_LABEL = "Premium (Top 25%)"

#: Advice thresholds as fractions of the market median (both strict).
LOW_PRICE_FACTOR = 0.8
HIGH_PRICE_FACTOR = 1.5

NO_COMPARABLES = "No comparable listings found"

PROBE_KEYS = ("neighbourhood", "room_type", "price")


def percentile_rank(lt, le, n):
    """Percentile of a score from counts below (``lt``) and at-or-below (``le``) it, of ``n``.

    ``(lt + le + (1 if le > lt else 0)) * 50 / n``: ties count half, and a
    score present in the data gets the extra half step.
    """
    bump = F.when(le > lt, F.lit(1)).otherwise(F.lit(0))
    return F.try_divide((lt + le + bump).cast("double") * F.lit(50.0), n.cast("double"))


def position_label_column(pct):
    """Market position label from a percentile."""
    expr = F.when(pct.isNull(), F.lit(None).cast("string"))
    for bound, label in POSITION_LABELS:
        expr = expr.when(pct <= bound, label)
    return expr.otherwise(TOP_POSITION_LABEL)


def recommendation_column(price, median):
    """Pricing advice of a price against a market median.

    Amounts print as whole numbers rounded half to even.
    """
    low = F.concat(
        F.lit("Consider increasing price. You're 20%+ below median ($"), whole_number_text(median), F.lit(")")
    )
    high = F.concat(
        F.lit("Price is premium. Ensure quality justifies $"), whole_number_text(price - median), F.lit(" above median")
    )
    return (
        F.when(median.isNull(), F.lit(None).cast("string"))
        .when(price < median * F.lit(LOW_PRICE_FACTOR), low)
        .when(price > median * F.lit(HIGH_PRICE_FACTOR), high)
        .otherwise(F.lit("Price is competitive within market range"))
    )


def _price_distribution(df: DataFrame) -> DataFrame:
    """Distinct non-NULL prices with the counts of prices below (``lt``) and at or below (``le``).

    A distributed prefix sum: distinct prices are range-partitioned, each
    partition sums its own running counts, and a table of one row per
    partition supplies the counts of all earlier partitions.  No step sorts
    all values in one task.
    """
    counts = df.filter(F.col("price").isNotNull()).groupBy("price").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("price").withColumn("part", F.spark_partition_id())
    per_part = ranged.groupBy("part").agg(F.sum("n").alias("part_n"))
    # One row per partition: running totals over partitions, in range order.
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_part.select(
        "part",
        (F.sum("part_n").over(upto) - F.col("part_n")).alias("before"),
        F.sum("part_n").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumn("le_in", F.sum("n").over(inside))
    joined = running.join(F.broadcast(offsets), "part")
    le = F.col("before") + F.col("le_in")
    return joined.select("price", (le - F.col("n")).alias("lt"), le.alias("le"), "total")


def percentile_of_score(df: DataFrame) -> DataFrame:
    """Percentile rank of each row's price among all non-NULL prices."""
    dist = _price_distribution(df)
    joined = df.join(dist, "price", "left")
    return joined.select(
        *row_keys(df), "price", percentile_rank(F.col("lt"), F.col("le"), F.col("total")).alias("price_percentile")
    )


def position_label(df: DataFrame) -> DataFrame:
    """Market position label of each row from its price percentile."""
    pct = percentile_of_score(df)
    return pct.select(*row_keys(df), "price_percentile", position_label_column(F.col("price_percentile")).alias("position"))


def price_recommendation(df: DataFrame) -> DataFrame:
    """Pricing advice for each row against the median of all prices."""
    median = df.select(F.percentile(F.col("price"), F.lit(0.5))).scalar()
    # Bound to one column so the subquery is planned and run once.
    out = df.withColumn("_market_median", median)
    advice = recommendation_column(F.col("price"), F.col("_market_median"))
    return out.select(*row_keys(df), "price", advice.alias("recommendation"))


def listing_probes(df: DataFrame) -> DataFrame:
    """One probe per distinct (neighbourhood, room_type, price) among the rows."""
    return df.select(*PROBE_KEYS).distinct()


def room_type_matches(patterns: DataFrame, room_types: DataFrame) -> DataFrame:
    """Pairs ``(pattern, room_type)`` where the room type contains a case-insensitive match.

    Both inputs are distinct values of the room-type categorical, so the
    non-equi join is between two small tables; adaptive execution broadcasts
    the smaller one when its measured size allows.  Java regular expressions
    with ``(?iu)`` give Unicode-aware case-insensitive search.
    """
    cond = F.expr("regexp_like(room_type, concat('(?iu)', pattern))")
    return patterns.join(room_types, cond, "inner").select("pattern", "room_type")


def _cells(df: DataFrame) -> DataFrame:
    """Rows counted per (neighbourhood, room type, price): the only pass over the listings.

    Every later step reads this aggregate, so the listing rows are shuffled
    once; all derived tables share its exchange.
    """
    return df.groupBy("neighbourhood", "room_type", "price").agg(F.count(F.lit(1)).alias("n"))


def _matches(cells: DataFrame, probes: DataFrame) -> DataFrame:
    rt_values = cells.filter(F.col("room_type").isNotNull()).select("room_type").distinct()
    patterns = probes.filter(F.col("room_type").isNotNull()).select(F.col("room_type").alias("pattern")).distinct()
    return room_type_matches(patterns, rt_values)


def _probe_keys(probes: DataFrame) -> DataFrame:
    return probes.select("neighbourhood", F.col("room_type").alias("pattern")).distinct()


def _comparable_counts(cells: DataFrame, probes: DataFrame, matches: DataFrame) -> DataFrame:
    by_nb = cells.groupBy("neighbourhood").agg(F.sum("n").alias("same_neighbourhood"))
    by_rt = cells.groupBy("room_type").agg(F.sum("n").alias("n"))
    by_pattern = matches.join(by_rt, "room_type").groupBy("pattern").agg(F.sum("n").alias("pattern_match"))
    by_nb_rt = cells.groupBy("neighbourhood", "room_type").agg(F.sum("n").alias("n"))
    overlap = (
        _probe_keys(probes)
        .join(matches, "pattern")
        .join(by_nb_rt, ["neighbourhood", "room_type"])
        .groupBy("neighbourhood", "pattern")
        .agg(F.sum("n").alias("both"))
    )
    p = probes.alias("p")
    out = (
        p.join(by_nb.alias("a"), F.col("p.neighbourhood") == F.col("a.neighbourhood"), "left")
        .join(by_pattern.alias("b"), F.col("p.room_type") == F.col("b.pattern"), "left")
        .join(
            overlap.alias("c"),
            (F.col("p.neighbourhood") == F.col("c.neighbourhood")) & (F.col("p.room_type") == F.col("c.pattern")),
            "left",
        )
    )
    same = F.coalesce(F.col("a.same_neighbourhood"), F.lit(0)).cast("bigint")
    pattern = F.coalesce(F.col("b.pattern_match"), F.lit(0)).cast("bigint")
    both = F.coalesce(F.col("c.both"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("p.neighbourhood").alias("neighbourhood"),
        F.col("p.room_type").alias("room_type"),
        F.col("p.price").alias("price"),
        same.alias("same_neighbourhood"),
        pattern.alias("pattern_match"),
        (same + pattern - both).alias("comparable_count"),
    )


def comparables(df: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Per probe: comparables in its neighbourhood, with a matching room type, and either."""
    cells = _cells(df)
    probes = probes if probes is not None else cells.select(*PROBE_KEYS)
    return _comparable_counts(cells, probes, _matches(cells, probes))


#: Buckets that the ranks of one pattern's prices are cut into, for the range join that picks median candidates.
RANK_BUCKETS = 256


def _join_on_keys(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as equal to NULL (a probe may have no neighbourhood)."""
    renamed = right.select(
        *[F.col(c).alias(f"_key_{c}") for c in cols], *[F.col(c) for c in right.columns if c not in cols]
    )
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_key_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_key_{c}" for c in cols])


def _rank_buckets(low, high):
    """Bucket numbers covering the 0-based rank range ``[low, high]``, of buckets ``width`` ranks wide."""
    return F.explode(F.sequence(F.floor(low / F.col("width")).cast("long"), F.floor(high / F.col("width")).cast("long")))


def competitive_position(df: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Score probe prices against their comparable listings.

    Per probe: comparable count, mean and median comparable price, the
    probe's percentile among them, its distance from the mean in percent, a
    position label and pricing advice.  A probe without comparables gets
    count 0 and an ``error`` text.

    Listings are counted per neighbourhood, room type and price once, and the
    counts are checkpointed, since every part of the plan starts from them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cells = _cells(df).checkpoint()
    probes = probes if probes is not None else cells.select(*PROBE_KEYS)
    return _position_by_rank_window(cells, probes, _matches(cells, probes))


def position_among(cells: DataFrame, probes: DataFrame, matches: DataFrame) -> DataFrame:
    """As ``competitive_position``, from counted ``cells`` and ready ``matches`` of patterns and room types.

    A NULL probe price leaves the percentile, the distance, the label and the
    advice NULL.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    scored = _position_by_rank_window(cells.checkpoint(), probes, matches.checkpoint())
    return scored.withColumn("recommendation", F.when(F.col("price").isNotNull(), F.col("recommendation")))


#: Price steps per doubling of the price, within which counts are summed before whole steps are.
STEPS_PER_DOUBLING = 8


def _shared_and_local(cells: DataFrame, keys: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced comparables that all probes of a pattern share, and those that only one neighbourhood adds."""
    priced = cells.filter(F.col("price").isNotNull())
    by_rt = priced.groupBy("room_type", "price").agg(F.sum("n").alias("n"))
    shared = matches.join(by_rt, "room_type").groupBy("pattern", "price").agg(F.sum("n").alias("n"))
    local = (
        keys.join(priced, "neighbourhood")
        .join(matches, ["pattern", "room_type"], "left_anti")
        .groupBy("neighbourhood", "pattern", "price")
        .agg(F.sum("n").alias("n"))
    )
    return shared, local


def _running_counts(counts: DataFrame) -> DataFrame:
    """``(pattern, price, n)`` with ``hi``, the pattern's count at or below the price.

    Counts are summed within narrow steps of the price and then over whole
    steps, so no task sorts all prices of a pattern.
    """
    step = F.floor(F.log2(F.greatest("price", F.lit(0.01))) * STEPS_PER_DOUBLING)
    stepped = counts.withColumn("step", step)
    earlier = Window.partitionBy("pattern").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = stepped.groupBy("pattern", "step").agg(F.sum("n").alias("in_step")).select(
        "pattern", "step", F.coalesce(F.sum("in_step").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("pattern", "step").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = stepped.withColumn("in_step", F.sum("n").over(inside))
    return summed.join(steps, ["pattern", "step"]).select("pattern", "price", "n", (F.col("before") + F.col("in_step")).alias("hi"))


def _centres(keys: DataFrame, shared: DataFrame, local: DataFrame, running: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per neighbourhood and pattern: count and mean of the comparables' prices, and their exact median.

    ``running`` holds the shared prices' running counts.  Only prices whose
    rank can be the middle one are looked at.
    """
    key = ["neighbourhood", "pattern"]
    # Totals per key: priced comparables, their sum, and the local size.
    shared_tot = shared.groupBy("pattern").agg(
        F.sum("n").alias("g_n"), F.sum(F.col("price") * F.col("n")).alias("g_s"), F.ceil(F.sum("n") / RANK_BUCKETS).alias("width"))
    local_tot = local.groupBy(*key).agg(F.sum("n").alias("l_n"), F.sum(F.col("price") * F.col("n")).alias("l_s"))
    g_n, l_n = F.coalesce(F.col("g_n"), F.lit(0)), F.coalesce(F.col("l_n"), F.lit(0))
    totals = (
        _join_on_keys(keys.join(shared_tot, "pattern", "left"), local_tot, key, "left")
        .select(
            *key,
            (g_n + l_n).alias("priced"),
            l_n.alias("m"),
            "width",
            F.try_divide(F.coalesce(F.col("g_s"), F.lit(0.0)) + F.coalesce(F.col("l_s"), F.lit(0.0)), g_n + l_n).alias(
                "market_avg"
            ),
        )
        .withColumn("pos", (F.col("priced") - 1).cast("double") / F.lit(2.0))
        .withColumn("r1", F.floor("pos").cast("long"))
        .withColumn("r2", F.ceil("pos").cast("long"))
    )

    # Shared prices with their 0-based rank range [lo, hi) within the pattern.
    ranked = running.filter("n > 0").withColumn("lo", F.col("hi") - F.col("n")).join(shared_tot.select("pattern", "width"), "pattern")
    shared_b = ranked.select("pattern", "price", "n", "lo", "hi", _rank_buckets(F.col("lo"), F.col("hi") - 1).alias("b"))
    wanted = totals.filter("width > 0").select(
        *key, "r1", "r2", "m", _rank_buckets(F.greatest(F.col("r1") - F.col("m"), F.lit(0)), F.least(F.col("r2"), F.col("priced") - F.col("m") - 1)).alias("b")
    )
    near = (
        wanted.join(shared_b, ["pattern", "b"])
        .filter((F.col("lo") <= F.col("r2")) & (F.col("hi") > F.col("r1") - F.col("m")))
        .select(*key, "price", "n", "lo")
        .distinct()
    )
    base = near.groupBy(*key).agg(F.min("lo").alias("base"))
    candidates = (
        near.select(*key, "price", "n")
        .unionByName(local.select(*key, "price", "n"))
        .groupBy(*key, "price")
        .agg(F.sum("n").alias("n"))
    )
    by_key = Window.partitionBy(*key).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        _join_on_keys(_join_on_keys(candidates, base, key, "left"), totals.select(*key, "r1", "r2", "pos"), key)
        .withColumn("at_or_below", F.coalesce(F.col("base"), F.lit(0)) + F.sum("n").over(by_key))
    )
    medians = ranked.groupBy(*key).agg(
        F.min(F.when(F.col("at_or_below") > F.col("r1"), F.col("price"))).alias("v1"),
        F.min(F.when(F.col("at_or_below") > F.col("r2"), F.col("price"))).alias("v2"),
        F.first("pos").alias("pos"),
        F.first("r1").alias("r1"),
    ).select(*key, (F.col("v1") + (F.col("v2") - F.col("v1")) * (F.col("pos") - F.col("r1"))).alias("market_median"))

    return totals, medians


def _position_by_rank_window(cells: DataFrame, probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Split comparables into a part shared by a pattern and a local one; exact medians from candidate ranks only."""
    counts = _comparable_counts(cells, probes, matches)
    keys = _probe_keys(probes)
    key = ["neighbourhood", "pattern"]
    shared, local = _shared_and_local(cells, keys, matches)

    # Probe prices join the shared ones with a count of zero, so one running sum serves ranks and probes.
    # It has one row per pattern and price and is stored, as the plan reads it four times.
    probe_prices = probes.filter(F.col("price").isNotNull()).select("neighbourhood", F.col("room_type").alias("pattern"), "price")
    zero = F.lit(0).cast("bigint").alias("n")
    running = _running_counts(
        shared.unionByName(probe_prices.select("pattern", "price", zero)).groupBy("pattern", "price").agg(F.sum("n").alias("n"))
    ).checkpoint()
    totals, medians = _centres(keys, running.filter("n > 0"), local, running)

    # Counts at or below each probe price, from both parts.
    shared_at = running.select("pattern", "price", F.col("n").alias("g_at"), F.col("hi").alias("g_le"))
    by_key = Window.partitionBy(*key).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_at = (
        local.unionByName(probe_prices.select(*key, "price", zero))
        .groupBy(*key, "price")
        .agg(F.sum("n").alias("n"))
        .select(*key, "price", F.col("n").alias("l_at"), F.sum("n").over(by_key).alias("l_le"))
    )

    c = counts.alias("c")

    def same(alias: str, *pairs: tuple[str, str]):
        cond = None
        for mine, theirs in pairs:
            term = F.col(f"c.{mine}").eqNullSafe(F.col(f"{alias}.{theirs}"))
            cond = term if cond is None else cond & term
        return cond

    joined = (
        c.join(totals.alias("k"), same("k", ("neighbourhood", "neighbourhood"), ("room_type", "pattern")), "left")
        .join(medians.alias("d"), same("d", ("neighbourhood", "neighbourhood"), ("room_type", "pattern")), "left")
        .join(shared_at.alias("g"), same("g", ("room_type", "pattern"), ("price", "price")), "left")
        .join(
            local_at.alias("l"),
            same("l", ("neighbourhood", "neighbourhood"), ("room_type", "pattern"), ("price", "price")),
            "left",
        )
    )
    price = F.col("c.price")
    has = F.col("c.comparable_count") > 0
    le = F.coalesce(F.col("g.g_le"), F.lit(0)) + F.coalesce(F.col("l.l_le"), F.lit(0))
    at = F.coalesce(F.col("g.g_at"), F.lit(0)) + F.coalesce(F.col("l.l_at"), F.lit(0))
    pct = F.when(price.isNotNull(), percentile_rank(le - at, le, F.col("k.priced")))
    avg = F.col("k.market_avg")
    median = F.col("d.market_median")

    def only(x):
        return F.when(has, x)

    return joined.select(
        F.col("c.neighbourhood").alias("neighbourhood"),
        F.col("c.room_type").alias("room_type"),
        price.alias("price"),
        F.col("c.comparable_count").alias("comparable_count"),
        only(avg).alias("market_avg"),
        only(median).alias("market_median"),
        only(pct).alias("price_percentile"),
        only(F.try_divide(price - avg, avg) * F.lit(100.0)).alias("price_vs_average"),
        only(position_label_column(pct)).alias("position"),
        only(recommendation_column(price, median)).alias("recommendation"),
        F.when(~has, F.lit(NO_COMPARABLES)).alias("error"),
    )


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.  They pair
# probes with listing rows directly (a brute-force theta join), which is
# exactly what the Spark plan avoids.

PERCENTILE_OF_SCORE_SQL = """
SELECT e.id, e.scrape_id, e.price,
       (d.lt + d.le + CASE WHEN d.le > d.lt THEN 1 ELSE 0 END) * 50.0 / d.total AS price_percentile
FROM enriched_listings e
LEFT JOIN (
    SELECT p.price,
           (SELECT count(*) FROM enriched_listings x WHERE x.price < p.price) AS lt,
           (SELECT count(*) FROM enriched_listings x WHERE x.price <= p.price) AS le,
           (SELECT count(price) FROM enriched_listings) AS total
    FROM (SELECT DISTINCT price FROM enriched_listings WHERE price IS NOT NULL) p
) d ON d.price = e.price"""
POSITION_LABEL_SQL = f"""
SELECT id, scrape_id, price_percentile,
       CASE WHEN price_percentile IS NULL THEN NULL
            WHEN price_percentile <= 25 THEN 'Budget (Bottom 25%)' WHEN price_percentile <= 50 THEN 'Below Average'
            WHEN price_percentile <= 75 THEN 'Above Average' ELSE 'Premium (Top 25%)' END AS position
FROM ({PERCENTILE_OF_SCORE_SQL})"""
_ADVICE_SQL = """CASE WHEN {m} IS NULL THEN NULL
     WHEN {p} < {m} * 0.8 THEN 'Consider increasing price. You''re 20%+ below median ($' || format('{{:.0f}}', {m}) || ')'
     WHEN {p} > {m} * 1.5 THEN 'Price is premium. Ensure quality justifies $' || format('{{:.0f}}', {p} - {m}) || ' above median'
     ELSE 'Price is competitive within market range' END"""
PRICE_RECOMMENDATION_SQL = f"""
SELECT e.id, e.scrape_id, e.price, {_ADVICE_SQL.format(p='e.price', m='st.m')} AS recommendation
FROM enriched_listings e CROSS JOIN (SELECT quantile_cont(price, 0.5) AS m FROM enriched_listings) st"""
_PAIRS_SQL = """
    SELECT p.neighbourhood, p.room_type, p.price AS probe_price, e.price, 1 AS hit,
           (e.neighbourhood = p.neighbourhood) AS same_nb,
           coalesce(regexp_matches(e.room_type, p.room_type, 'i'), false) AS rt_match
    FROM (SELECT DISTINCT neighbourhood, room_type, price FROM enriched_listings) p
    JOIN enriched_listings e
      ON e.neighbourhood = p.neighbourhood OR coalesce(regexp_matches(e.room_type, p.room_type, 'i'), false)"""
COMPARABLES_SQL = f"""
SELECT p.neighbourhood, p.room_type, p.price,
       coalesce(sum(CASE WHEN c.same_nb THEN 1 ELSE 0 END), 0)::BIGINT AS same_neighbourhood,
       coalesce(sum(CASE WHEN c.rt_match THEN 1 ELSE 0 END), 0)::BIGINT AS pattern_match,
       count(c.hit)::BIGINT AS comparable_count
FROM (SELECT DISTINCT neighbourhood, room_type, price FROM enriched_listings) p
LEFT JOIN ({_PAIRS_SQL}) c
  ON c.neighbourhood IS NOT DISTINCT FROM p.neighbourhood AND c.room_type IS NOT DISTINCT FROM p.room_type
 AND c.probe_price IS NOT DISTINCT FROM p.price
GROUP BY p.neighbourhood, p.room_type, p.price"""
COMPETITIVE_POSITION_SQL = f"""
SELECT neighbourhood, room_type, price, comparable_count, market_avg, market_median, price_percentile,
       (price - market_avg) / market_avg * 100 AS price_vs_average,
       CASE WHEN price_percentile IS NULL THEN NULL
            WHEN price_percentile <= 25 THEN 'Budget (Bottom 25%)' WHEN price_percentile <= 50 THEN 'Below Average'
            WHEN price_percentile <= 75 THEN 'Above Average' ELSE 'Premium (Top 25%)' END AS position,
       {_ADVICE_SQL.format(p='price', m='market_median')} AS recommendation,
       CASE WHEN comparable_count = 0 THEN 'No comparable listings found' END AS error
FROM (
    SELECT p.neighbourhood, p.room_type, p.price,
           count(c.hit)::BIGINT AS comparable_count,
           avg(c.price) AS market_avg,
           quantile_cont(c.price, 0.5) AS market_median,
           (count(*) FILTER (WHERE c.price < p.price) + count(*) FILTER (WHERE c.price <= p.price)
            + CASE WHEN count(*) FILTER (WHERE c.price <= p.price) > count(*) FILTER (WHERE c.price < p.price)
                   THEN 1 ELSE 0 END) * 50.0 / nullif(count(c.price), 0) AS price_percentile
    FROM (SELECT DISTINCT neighbourhood, room_type, price FROM enriched_listings) p
    LEFT JOIN ({_PAIRS_SQL}) c
      ON c.neighbourhood IS NOT DISTINCT FROM p.neighbourhood AND c.room_type IS NOT DISTINCT FROM p.room_type
     AND c.probe_price IS NOT DISTINCT FROM p.price
    GROUP BY p.neighbourhood, p.room_type, p.price
)"""
