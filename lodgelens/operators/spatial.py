"""Listings in space: the nearest comparables of each, and areas of high or low prices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import spread

EARTH_RADIUS_KM = 6371.0
NEIGHBOURS = 10
#: Search cells have edges of 2 ** -level earth radii: from more than the whole globe down to 1.5 metres.
COARSEST, FINEST = -1, 22
#: Listings of its own cell, at most, from which a place learns how far its search must reach.
FIRST_LOOK = 64
#: Cells of the price map are a hundredth of a degree wide.
CELLS_PER_DEGREE = 100
#: Standard deviations from the mean that mark a hot or cold spot.
SIGNIFICANT = 1.96

_PLACE = ["room_type", "latitude", "longitude"]
_CELL = ["room_type", "level", "x", "y", "z"]


def newest_rows(listings: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of each listing's row with the latest ``last_scraped``, then the largest ``scrape_id``."""
    newest = F.max_by(F.struct(*columns), F.struct("last_scraped", "scrape_id"))
    return listings.groupBy("id").agg(newest.alias("_row")).select("id", "_row.*")


def _cell_at(level: Column, around: bool = False) -> Column:
    """Array of cells ``(x, y, z)`` of the given level that hold or, with ``around``, touch the place.

    The grid lies in the space around the globe, not on its surface, so it has
    neither poles nor a date line.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    x, y, z = (F.floor((axis + 1) * F.pow(F.lit(2.0), level)).cast("long") for axis in axes)
    if not around:
        return F.array(F.struct(x.alias("x"), y.alias("y"), z.alias("z")))
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i, j, k in steps))


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    up, along = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    h = F.pow(F.sin(up), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(along), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_comparables(clean: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each listing's price against the ``k`` nearest listings of its room type, wherever they lie.

    Exact, without comparing all pairs.  Space is divided into cells on several
    levels.  The smallest cell around a place that holds more than ``k``
    listings shows how far its nearest can be at most.  Each place then searches
    the cells, of about that size, that touch its own, and keeps only listings
    within that reach: crowded areas in small cells, remote ones as far as it takes.

    Listings at one place are searched for together, and only the ``k`` + 1
    with the smallest ids can be anyone's neighbours, so a tower with thousands
    of listings costs no more than one with eleven.
    """
    listings = newest_rows(clean, "room_type", "price", "latitude", "longitude")
    first = Window.partitionBy(*_PLACE).orderBy("id")
    found = spread(listings.withColumn("_nth", F.row_number().over(first)).filter(F.col("_nth") <= k + 1), "id")
    levels = F.sequence(F.lit(COARSEST), F.lit(FINEST))
    placed = found.withColumn("level", F.explode(levels)).select("*", F.inline(_cell_at(F.col("level"))))
    crowded = placed.groupBy(*_CELL).agg(F.count("*").alias("n")).filter(F.col("n") > k).drop("n")

    places = placed.filter("_nth = 1").join(crowded.withColumn("enough", F.col("level")), _CELL, "left").groupBy(*_PLACE).agg(
        F.coalesce(F.max("enough"), F.lit(COARSEST)).alias("level")).select("*", F.inline(_cell_at(F.col("level"))))
    some = placed.withColumn("_look", F.row_number().over(Window.partitionBy(*_CELL).orderBy("id"))).filter(F.col("_look") <= max(FIRST_LOOK, k + 1))
    looks = some.groupBy(*_CELL).agg(F.collect_list(F.struct("latitude", "longitude")).alias("_some"))
    seen = F.transform("_some", lambda at: _distance_km(F.col("latitude"), F.col("longitude"), at["latitude"], at["longitude"]))
    # The slack covers rounding.  Too few listings for k neighbours leave the reach NULL: then all are searched.
    reach = F.get(F.sort_array(seen), F.lit(k)) * (1 + 1e-6) + 1e-6
    width = 2 * F.sin(F.least(F.col("reach") / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2)))
    level = F.greatest(F.least(F.floor(-F.log2(width)), F.lit(FINEST)), F.lit(COARSEST)).cast("int")
    searched = places.join(looks, _CELL).select(*_PLACE, reach.alias("reach")).withColumn(
        "level", F.when(F.col("reach").isNull(), COARSEST).otherwise(level)).select("*", F.inline(_cell_at(F.col("level"), around=True)))
    candidates = placed.select(*_CELL, "id", "price", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    pairs = searched.join(candidates, _CELL).withColumn(
        "km", _distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))).filter("reach is null or km <= reach")
    nearest = Window.partitionBy(*_PLACE).orderBy("km", "id")
    near = (
        pairs.select(*_PLACE, "km", "id", "price").withColumn("_nth", F.row_number().over(nearest)).filter(F.col("_nth") <= k + 1)
        .groupBy(*_PLACE).agg(F.sort_array(F.collect_list(F.struct("km", "id", "price"))).alias("_near"))
    )
    others = F.slice(F.filter("_near", lambda other: other["id"] != F.col("id")), 1, k)
    out = listings.join(near, _PLACE).withColumn("_near", others).withColumn("_prices", F.sort_array("_near.price"))
    n = F.size("_near")
    median = (F.get("_prices", ((n - 1) / 2).cast("int")) + F.get("_prices", (n / 2).cast("int"))) / 2
    return out.select(
        "id", "room_type", "price", n.cast("long").alias("neighbour_count"), F.array_max("_near.km").alias("radius_km"),
        median.alias("nearby_median"), ((F.col("price") - median) / median * 100).alias("price_gap"))


def price_hot_spots(clean: DataFrame) -> DataFrame:
    """Map cells with the mean price of their listings, and how unusual prices around them are.

    ``z_score`` compares the log prices of a cell and the eight around it with
    what shuffling all prices among the listings would give.  Cells send their
    sums to their neighbours, so listings are never paired.
    """
    at = {f"cell_{axis}": F.floor(F.col(c) * CELLS_PER_DEGREE).cast("long") for axis, c in (("y", "latitude"), ("x", "longitude"))}
    listings = newest_rows(clean, "price", "latitude", "longitude").withColumn("_log", F.log1p("price")).withColumns(at)
    cells = listings.groupBy("cell_y", "cell_x").agg(
        F.count("*").alias("listing_count"), F.avg("price").alias("avg_price"), F.sum("_log").alias("_sum"))
    steps = F.array(*(F.struct(F.lit(j).alias("_j"), F.lit(i).alias("_i")) for j in (-1, 0, 1) for i in (-1, 0, 1)))
    blocks = cells.select("cell_y", "cell_x", "listing_count", "_sum", F.inline(steps)).groupBy(
        (F.col("cell_y") + F.col("_j")).alias("cell_y"), (F.col("cell_x") + F.col("_i")).alias("cell_x")).agg(
        F.sum("listing_count").alias("block_count"), F.sum("_sum").alias("_total"))
    market = listings.agg(F.struct(
        F.count("*").alias("n"), F.avg("_log").alias("mean"), F.stddev_pop("_log").alias("sd"),
        (F.min("_log") < F.max("_log")).alias("varied"))).scalar()
    w, m = F.col("block_count"), F.col("_market")
    spread = m["sd"] * F.sqrt(w * (m["n"] - w) / (m["n"] - 1))
    z = F.when(m["varied"] & (w < m["n"]), (F.col("_total") - w * m["mean"]) / spread)
    return cells.drop("_sum").join(blocks, ["cell_y", "cell_x"]).withColumn("_market", market).withColumn("z_score", z).select(
        "cell_y", "cell_x", "listing_count", "avg_price", "block_count", "z_score",
        F.when(F.col("z_score") >= SIGNIFICANT, "hot").when(F.col("z_score") <= -SIGNIFICANT, "cold").otherwise("none").alias("spot"))


# DuckDB statements over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operators.  The first one
# compares all pairs of listings.

_NEWEST_SQL = """newest AS (
    SELECT * FROM clean_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) = 1
)"""
NEARBY_COMPARABLES_SQL = f"""
, {_NEWEST_SQL}, pairs AS (
    SELECT a.id, b.price, 2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km, b.id AS other
    FROM newest a JOIN newest b ON a.room_type = b.room_type AND a.id <> b.id
), near AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, other) <= 10
), summary AS (
    SELECT id, count(*) AS n, max(km) AS km, quantile_cont(price, 0.5) AS median FROM near GROUP BY id
)
SELECT a.id, a.room_type, a.price, coalesce(s.n, 0)::BIGINT AS neighbour_count, s.km AS radius_km, s.median AS nearby_median,
       (a.price - s.median) / s.median * 100 AS price_gap
FROM newest a LEFT JOIN summary s ON s.id = a.id"""
PRICE_HOT_SPOTS_SQL = f"""
, {_NEWEST_SQL}, placed AS (
    SELECT floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x, price, ln(1 + price) AS x FROM newest
), market AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s, min(x) < max(x) AS varied FROM placed),
cells AS (SELECT cell_y, cell_x, count(*) AS listing_count, avg(price) AS avg_price FROM placed GROUP BY ALL),
blocks AS (
    SELECT c.cell_y, c.cell_x, count(*) AS w, sum(p.x) AS t
    FROM cells c JOIN placed p ON abs(p.cell_y - c.cell_y) <= 1 AND abs(p.cell_x - c.cell_x) <= 1 GROUP BY ALL
), scored AS (
    SELECT c.*, b.w AS block_count, CASE WHEN varied AND b.w < n THEN (t - w * m) / (s * sqrt(w * (n - w) / (n - 1))) END AS z_score
    FROM cells c JOIN blocks b USING (cell_y, cell_x) CROSS JOIN market
)
SELECT *, CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot FROM scored"""
