"""Subtotals for a dashboard that drills down by place, room type and price tier."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import table_path
from lodgelens.sources.store import replace_table

PLACES = ((), ("district",), ("district", "neighbourhood"))
LEVELS = ("district", "neighbourhood", "room_type", "price_category")
#: Enriched columns that the subtotals read.
COLUMNS = ("neighbourhood_group_cleansed", "neighbourhood", "room_type", "price_category", "host_id", "price", "occupancy_rate")


def drilldown(enriched: DataFrame) -> DataFrame:
    """One row per subtotal: a place, room type and price tier, or all of each, shown as NULL.

    Twelve kinds of subtotal come from one pass.  Rows without a district count
    in subtotals over the whole market only.
    """
    sets = [[*place, *kind, *tier] for place, kind, tier in product(PLACES, ((), ("room_type",)), ((), ("price_category",)))]
    rows = enriched.withColumnRenamed("neighbourhood_group_cleansed", "district")
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *LEVELS).agg(
        F.count("*").alias("listing_count"), F.countDistinct("host_id").alias("host_count"), F.avg("price").alias("avg_price"),
        F.percentile("price", F.lit(0.5)).alias("median_price"), F.avg("occupancy_rate").alias("avg_occupancy"),
        F.grouping("district").alias("_all"))
    return totals.filter("_all = 1 or district is not null").drop("_all")


def market_drilldown(enriched: DataFrame, store: str) -> DataFrame:
    """Store the subtotals as table ``market_drilldown`` and return it."""
    path = table_path(store, "market_drilldown")
    totals = drilldown(enriched)
    replace_table(totals, path)
    return enriched.sparkSession.read.schema(totals.schema).parquet(path)


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark plan.

MARKET_DRILLDOWN_SQL = "\nUNION ALL ".join(
    f"""SELECT {', '.join(c if c in chosen else f'NULL AS {c}' for c in LEVELS)}, count(*) AS listing_count,
       count(DISTINCT host_id) AS host_count, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price, avg(occupancy_rate) AS avg_occupancy
FROM (SELECT *, neighbourhood_group_cleansed AS district FROM enriched_listings)
{'WHERE district IS NOT NULL' if place else ''} {'GROUP BY ' + ', '.join(chosen) if chosen else 'HAVING count(*) > 0'}"""
    for place, kind, tier in product(PLACES, ((), ("room_type",)), ((), ("price_category",))) for chosen in [(*place, *kind, *tier)])
