"""Reading the raw tables and storing results as tables."""

from lodgelens.sources.readers import (
    read_calendar,
    read_calendar_raw,
    read_listings,
    read_listings_raw,
    read_reviews,
    validate_listings,
)
from lodgelens.sources.store import ingest_all, read_table, write_table

__all__ = [
    "ingest_all",
    "read_calendar",
    "read_calendar_raw",
    "read_listings",
    "read_listings_raw",
    "read_reviews",
    "read_table",
    "validate_listings",
    "write_table",
]
