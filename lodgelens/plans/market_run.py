"""End-to-end market run: enrich, summarise and store the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelens.operators.market import market_overview
from lodgelens.operators.neighborhoods import top_neighborhoods
from lodgelens.plans.enrich import enrich_listings
from lodgelens.session import table_path
from lodgelens.sources.store import WRITE_RESULT, replace_table


def run_market_analysis(
    listings: DataFrame, calendar: DataFrame | None, reviews: DataFrame | None, store: str, top_n: int = 10
) -> DataFrame:
    """Enrich listings, then store the enriched table, the market overview and the top neighbourhoods.

    The enriched table is written first and read back, so the two summaries
    start from stored data instead of recomputing the enrichment (the write
    cuts the lineage).  Empty listings stop the run with no output rows.
    Returns ``(table_name, row_count)`` per stored table.
    """
    spark = listings.sparkSession
    if listings.isEmpty():
        return spark.createDataFrame([], WRITE_RESULT)
    enriched = enrich_listings(listings, calendar, reviews)
    rows = []
    path = table_path(store, "enriched_listings")
    rows.append(("enriched_listings", replace_table(enriched, path)))
    stored = spark.read.parquet(path)
    rows.append(("market_overview", replace_table(market_overview(stored), table_path(store, "market_overview"))))
    rows.append(
        ("top_neighborhoods", replace_table(top_neighborhoods(stored, top_n), table_path(store, "top_neighborhoods")))
    )
    return spark.createDataFrame(rows, WRITE_RESULT)


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the row counts the run reports.

RUN_MARKET_ANALYSIS_SQL = """
SELECT table_name, row_count FROM (
    SELECT 1 AS k, 'enriched_listings' AS table_name, (SELECT count(*) FROM enriched_listings) AS row_count
    UNION ALL SELECT 2, 'market_overview', 1
    UNION ALL SELECT 3, 'top_neighborhoods', least(10, (SELECT count(DISTINCT neighbourhood) FROM clean_listings))
) WHERE (SELECT count(*) FROM listings) > 0"""
