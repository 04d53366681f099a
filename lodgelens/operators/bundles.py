"""Amenities that hosts offer together, and what a bundle adds to the price."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.amenities import amenity_items, premium_within_groups

#: A bundle is held by one in so many listing rows at least.
ONE_IN = 20
GROUP = ["neighbourhood", "room_type"]


def amenity_bundles(listings: DataFrame) -> DataFrame:
    """Every frequent set of two or more amenities, with its lift and its premium over the best single one.

    Spark ML's frequent-pattern growth finds the sets.  Rows that offer the
    same in the same group are summed first; these sums then meet the bundles
    that begin with one of their amenities, never all bundles.
    """
    rows = listings.select(*GROUP, "price", F.sort_array(amenity_items()).alias("items"))
    count = rows.count()
    model = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / ONE_IN).fit(rows.select("items"))
    sets = model.freqItemsets.select(F.sort_array("items").alias("bundle"), "freq").filter(F.col("freq") * ONE_IN >= count)
    sets = sets.checkpoint()

    offers = rows.groupBy(*GROUP, "items").agg(F.count("*").alias("n"), F.sum("price").alias("s"))
    begun = offers.withColumn("first", F.explode("items")).join(sets.select("bundle", F.element_at("bundle", 1).alias("first")), "first")
    held = begun.filter(F.size(F.array_except("bundle", "items")) == 0)
    having = held.groupBy("bundle", *GROUP).agg(F.sum("n").alias("n_with"), F.sum("s").alias("s_with"))
    totals = offers.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    premiums = premium_within_groups(having, totals, "bundle").select("bundle", "price_premium").join(sets, "bundle").checkpoint()

    single = premiums.filter(F.size("bundle") == 1).select(
        F.element_at("bundle", 1).alias("amenity"), F.col("freq").alias("_freq"), F.col("price_premium").alias("_premium"))
    bundles = premiums.filter(F.size("bundle") > 1)
    parts = bundles.select("bundle", F.explode("bundle").alias("amenity")).join(single, "amenity").groupBy("bundle").agg(
        F.sum(F.log(F.col("_freq") / count)).alias("_chance"), F.max("_premium").alias("_best"))
    text = F.concat(F.lit("{"), F.array_join(F.transform("bundle", lambda item: F.concat(F.lit('"'), item, F.lit('"'))), ","), F.lit("}"))
    return bundles.join(parts, "bundle").select(
        text.alias("bundle"), F.size("bundle").cast("long").alias("size"), F.col("freq").alias("listing_count"),
        (F.col("freq") / count / F.exp("_chance")).alias("lift"), "price_premium", (F.col("price_premium") - F.col("_best")).alias("extra_premium"))
