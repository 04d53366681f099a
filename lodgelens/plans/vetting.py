"""Vet the raw tables before analysis: accepted rows, quarantined rows and a count per rule.

Values are only read, never cast in a way that fails, so no bad row stops the
run.  Every input row ends in exactly one of the two parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import table_path

#: A plain decimal number, as left once ``$`` and ``,`` are removed.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

RULES = {
    "listings": ("repeated", "unpriced"),
    "calendar": ("unknown_listing", "unknown_availability", "unreadable_price"),
    "reviews": ("repeated", "unknown_listing", "undated"),
}
REPORT = "table_name string, rule string, rows_checked bigint, rows_failed bigint"


def _mark_repeats(df: DataFrame) -> DataFrame:
    """The same rows with ``repeated``: true for all but one of the rows that are equal in every column.

    Equal rows are counted first and spread out again, so a row repeated very
    often does not gather in one task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = counted.drop("_copies").withColumn("repeated", F.lit(False))
    others = counted.filter("_copies > 1").withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
    return first.unionByName(others.drop("_copies", "_copy").withColumn("repeated", F.lit(True)))


def _mark_unknown(df: DataFrame, listings: DataFrame) -> DataFrame:
    """The same rows with ``unknown_listing``: true where no listing has the row's ``listing_id``."""
    known = listings.select(F.col("id").alias("_known")).distinct()
    return df.join(known, df["listing_id"] == known["_known"], "left").withColumn(
        "unknown_listing", F.col("_known").isNull()).drop("_known")


def _store_vetted(df: DataFrame, name: str, conditions: dict[str, Column], store: str) -> list[tuple[str, str, int, int]]:
    """Write ``df`` in its two parts in one pass and count the rows that break each rule."""
    columns = [c for c in df.columns if c not in RULES[name]]
    broken = F.array_compact(F.array(*(F.when(conditions.get(rule, F.col(rule)), F.lit(rule)) for rule in RULES[name])))
    vetted = df.select(*columns, broken.alias("broken_rules")).withColumn(
        "status", F.when(F.size("broken_rules") == 0, "accepted").otherwise("quarantined"))
    path = table_path(store, f"vetted_{name}")
    vetted.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = df.sparkSession.read.schema(vetted.schema).parquet(path)
    failed = [F.count_if(F.array_contains("broken_rules", rule)) for rule in RULES[name]]
    rows, *counts = stored.agg(F.count(F.lit(1)), *failed, F.count_if(F.size("broken_rules") > 0)).first()
    return [(name, rule, rows, count) for rule, count in zip((*RULES[name], "any"), counts, strict=True)]


def vet_market_data(listings: DataFrame, calendar: DataFrame, reviews: DataFrame, store: str) -> DataFrame:
    """Split each raw table into accepted and quarantined rows; report rows checked and failed per rule.

    The parts are stored as ``vetted_<table>``, split by ``status``;
    ``broken_rules`` names the rules that a row breaks.  The rule ``any``
    counts the rows that break at least one.
    """
    amount = F.translate("price", "$,", "")
    number = F.coalesce(amount.rlike(NUMBER), F.lit(False))
    availability_known = F.coalesce(F.col("available").isin("t", "f"), F.lit(False))
    report = [
        _store_vetted(_mark_repeats(listings), "listings", {
            "unpriced": ~(number & F.coalesce(F.expr("try_cast(translate(price, '$,', '') AS double)") > 0, F.lit(False)))}, store),
        _store_vetted(_mark_unknown(calendar, listings), "calendar", {
            "unknown_availability": ~availability_known,
            "unreadable_price": F.col("price").isNotNull() & ~number & (amount != "")}, store),
        _store_vetted(_mark_unknown(_mark_repeats(reviews), listings), "reviews", {"undated": F.col("date").isNull()}, store),
    ]
    return listings.sparkSession.createDataFrame(reduce(list.__add__, report), REPORT)


# DuckDB statement over the raw tables, used by the test suite.

VET_MARKET_DATA_SQL = r"""
WITH l AS (
    SELECT row_number() OVER (PARTITION BY l) > 1 AS repeated,
           NOT coalesce(try_cast(replace(replace(price, '$', ''), ',', '') AS DOUBLE) > 0, false) AS unpriced
    FROM listings l
), c AS (
    SELECT NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id) AS unknown_listing,
           coalesce(available NOT IN ('t', 'f'), true) AS unknown_availability,
           price IS NOT NULL AND replace(replace(price, '$', ''), ',', '') <> ''
               AND try_cast(replace(replace(price, '$', ''), ',', '') AS DOUBLE) IS NULL AS unreadable_price
    FROM calendar c
), r AS (
    SELECT row_number() OVER (PARTITION BY r) > 1 AS repeated,
           NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = r.listing_id) AS unknown_listing, date IS NULL AS undated
    FROM reviews r
)
SELECT 'listings' AS table_name, unnest(['repeated', 'unpriced', 'any']) AS rule, count(*) AS rows_checked,
       unnest([count_if(repeated), count_if(unpriced), count_if(repeated OR unpriced)])::BIGINT AS rows_failed FROM l
UNION ALL
SELECT 'calendar', unnest(['unknown_listing', 'unknown_availability', 'unreadable_price', 'any']), count(*),
       unnest([count_if(unknown_listing), count_if(unknown_availability), count_if(unreadable_price),
               count_if(unknown_listing OR unknown_availability OR unreadable_price)]) FROM c
UNION ALL
SELECT 'reviews', unnest(['repeated', 'unknown_listing', 'undated', 'any']), count(*),
       unnest([count_if(repeated), count_if(unknown_listing), count_if(undated),
               count_if(repeated OR unknown_listing OR undated)]) FROM r"""
