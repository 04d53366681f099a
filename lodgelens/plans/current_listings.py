"""Current-listings table: the newest scrape of every listing, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelens.operators.scrapes import latest_scrapes
from lodgelens.sources.store import read_versioned, write_version


def upsert_listing_scrapes(scrapes: DataFrame, table: str) -> DataFrame:
    """Merge ``scrapes`` into the current-listings table at ``table`` and return it.

    The stored table and the batch are reduced together to the newest row per
    id, and the result is written as a new complete version.  Replaying a
    batch, or merging batches in any order or split, gives the same table.
    """
    spark = scrapes.sparkSession
    current = read_versioned(spark, table, scrapes.schema)
    merged = latest_scrapes(current.unionByName(scrapes))
    write_version(merged, table)
    return read_versioned(spark, table, scrapes.schema)
