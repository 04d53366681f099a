"""Export of every chart dataset as a stored table, with a manifest."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodgelens.operators import charts, market
from lodgelens.session import table_path
from lodgelens.sources.store import replace_table

log = logging.getLogger(__name__)

MANIFEST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)

#: Enriched columns the chart datasets read; the stored copy keeps only these.
CHART_COLUMNS = (
    "id", "neighbourhood", "room_type", "price", "price_category", "availability_365", "number_of_reviews",
    "latitude", "longitude",
)

#: Dataset names and the functions computing them from enriched listings.
CHART_DATASETS = (
    ("price_distribution", charts.price_histogram),
    ("neighborhood_prices", lambda df: charts.neighborhood_price_bars(df, 15)),
    ("room_type_analysis", market.room_type_distribution),
    ("room_type_boxes", charts.room_type_box_stats),
    ("price_map", charts.price_map_points),
    ("availability", charts.availability_histogram),
    ("reviews_vs_price", charts.reviews_vs_price),
    ("price_categories", charts.price_category_counts),
    ("dashboard_neighborhoods", lambda df: charts.neighborhood_price_bars(df, 10)),
)


def export_chart_data(enriched: DataFrame, store: str, datasets=CHART_DATASETS, parallelism: int = 4) -> DataFrame:
    """Write each chart dataset as its own table and return ``(name, row_count, location)``.

    The enriched listings are written once to the store and every dataset is
    computed from that stored copy; the dataset writes are independent Spark
    jobs submitted together.  A dataset whose columns are missing or whose
    computation fails is logged and skipped; the others are still written.
    """
    spark = enriched.sparkSession
    source = table_path(store, "_enriched_listings")
    replace_table(enriched, source)
    stored = spark.read.parquet(source)

    def write(item):
        name, build = item
        location = table_path(store, name)
        try:
            return name, replace_table(build(stored), location), location
        except Exception as exc:  # one failing chart must not stop the others
            log.warning("chart dataset %s skipped: %s", name, exc)
            return None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for r in pool.map(write, datasets) if r is not None]
    return spark.createDataFrame(rows, MANIFEST)
