"""Dashboard refresh: recompute and store the five workbook sheets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodgelens.operators import workbook
from lodgelens.session import ensure_checkpoint_dir, table_path
from lodgelens.sources.store import replace_table

SHEET_RESULT = T.StructType([T.StructField("sheet", T.StringType()), T.StructField("row_count", T.LongType())])

def dashboard_refresh(listings: DataFrame, calendar: DataFrame, store: str, parallelism: int = 4) -> DataFrame:
    """Store every sheet as a table named like the sheet, replacing old contents.

    The calendar is counted per listing once and joined to the listings; that
    compact listing-nights table is checkpointed and feeds four sheets, while
    the weekly revenue sheet aggregates the calendar by week.  The five writes
    are independent Spark jobs submitted together.  Returns
    ``(sheet, row_count)`` per stored sheet; reruns replace each table whole.
    """
    spark = listings.sparkSession
    ensure_checkpoint_dir(spark)
    nights = workbook.listing_nights(listings, calendar).checkpoint(eager=True)
    sheets = (
        ("avg_price_by_zipcode", lambda: workbook.avg_price_by_zipcode_from_nights(nights)),
        ("zipcode_price_map", lambda: workbook.zipcode_price_map_from_nights(nights)),
        ("weekly_revenue", lambda: workbook.weekly_revenue(listings, calendar)),
        ("avg_price_by_bedrooms", lambda: workbook.avg_price_by_bedrooms_from_nights(nights)),
        ("listings_by_bedrooms", lambda: workbook.listings_by_bedrooms_from_nights(nights)),
    )

    def store_sheet(item):
        name, build = item
        return name, replace_table(build(), table_path(store, name))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(store_sheet, sheets))
    return spark.createDataFrame(rows, SHEET_RESULT)


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the row counts the refresh reports.

DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS sheet, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in (
        ("avg_price_by_zipcode", workbook.AVG_PRICE_BY_ZIPCODE_SQL),
        ("zipcode_price_map", workbook.ZIPCODE_PRICE_MAP_SQL),
        ("weekly_revenue", workbook.WEEKLY_REVENUE_SQL),
        ("avg_price_by_bedrooms", workbook.AVG_PRICE_BY_BEDROOMS_SQL),
        ("listings_by_bedrooms", workbook.LISTINGS_BY_BEDROOMS_SQL),
    )
)
