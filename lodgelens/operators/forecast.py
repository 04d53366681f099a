"""Demand forecasts from the course of past reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.cleaning import TEXT_DEFAULTS
from lodgelens.operators.spatial import newest_rows

#: Weights of the newest month in the smoothed level, and of its change in the smoothed growth.
LEVEL_WEIGHT, GROWTH_WEIGHT = 0.1, 0.02
#: After so many months a review counts half as much for its neighbourhood's share.
HALF_LIFE_MONTHS = 6


def _smoothed(series: Column) -> Column:
    """``struct(level, growth)`` at the end of an ordered series, by double exponential smoothing."""
    start = F.struct(F.element_at(series, 1).alias("level"), F.lit(0.0).alias("growth"))

    def step(state: Column, value: Column) -> Column:
        expected = state["level"] + state["growth"]
        level = expected + LEVEL_WEIGHT * (value - expected)
        growth = state["growth"] + GROWTH_WEIGHT * (level - state["level"] - state["growth"])
        return F.struct(level.alias("level"), growth.alias("growth"))

    return F.aggregate(F.slice(series, F.lit(2), F.size(series)), start, step)


def review_demand_forecast(listings: DataFrame, reviews: DataFrame, years: tuple[int, ...] = (2015, 2016), unfinished: int = 2016) -> DataFrame:
    """Expected reviews per neighbourhood and month of each of ``years``, beside what came and last year's number.

    A year's forecast knows only the reviews dated before it.  The logarithm
    of the market's monthly reviews is smoothed into a level and a growth a
    month, which are carried on for twelve months; each neighbourhood gets its
    share of late.  Single neighbourhoods have too few reviews for a trend of
    their own.  ``actual`` is NULL in the ``unfinished`` year.  Copies of a
    review count once; reviews without a date or a known listing are left out.
    """
    places = newest_rows(listings, "neighbourhood").select(
        F.col("id").alias("listing_id"), F.coalesce("neighbourhood", F.lit(TEXT_DEFAULTS["neighbourhood"])).alias("neighbourhood"))
    dated = reviews.filter("date is not null").select("id", "listing_id", "date").dropDuplicates(["id"])
    monthly = dated.join(places, "listing_id").groupBy("neighbourhood", F.trunc("date", "month").alias("month")).agg(F.count("*").alias("n"))

    start = F.make_date("year", F.lit(1), F.lit(1))
    past = monthly.withColumn("year", F.explode(F.array(*map(F.lit, years)))).filter(F.col("month") < start)
    past = past.withColumn("age", (F.months_between(start, "month") - 1).cast("int"))
    recent = F.sum(F.col("n") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_MONTHS))
    shares = past.groupBy("year", "neighbourhood").agg(recent.alias("recent"))
    by_age = past.groupBy("year", "age").agg(F.sum("n").alias("n"))
    seen = by_age.groupBy("year").agg(F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("seen"), F.max("age").alias("oldest"))
    series = F.transform(F.sequence("oldest", F.lit(0), F.lit(-1)), lambda age: F.log1p(F.coalesce(F.try_element_at("seen", age), F.lit(0)).cast("double")))
    trend = seen.select("year", _smoothed(series).alias("trend")).join(shares.groupBy("year").agg(F.sum("recent").alias("all_recent")), "year")

    months = F.sequence(F.lit(1), F.lit(12))
    wanted = places.select("neighbourhood").distinct().withColumn("year", F.explode(F.array(*map(F.lit, years)))).withColumn("_m", F.explode(months))
    wanted = wanted.withColumn("month", F.make_date("year", "_m", F.lit(1))).withColumn("_last", F.make_date(F.col("year") - 1, "_m", F.lit(1)))
    expected = F.expm1(F.col("trend.level") + F.col("_m") * F.col("trend.growth")) * F.col("recent") / F.col("all_recent")
    known = wanted.join(shares, ["year", "neighbourhood"], "left").join(trend, "year", "left")
    return (
        known.join(monthly.withColumnRenamed("n", "_actual"), ["neighbourhood", "month"], "left")
        .join(monthly.toDF("neighbourhood", "_last", "_before"), ["neighbourhood", "_last"], "left")
        .select("neighbourhood", "month", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
                F.when(F.col("year") != unfinished, F.coalesce("_actual", F.lit(0))).alias("actual"),
                F.coalesce("_before", F.lit(0)).alias("last_year"))
    )
