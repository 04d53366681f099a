"""From CSV files to typed tables, with a profile of every stored column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens import schemas
from lodgelens.operators.cleaning import numeric_columns
from lodgelens.session import table_path
from lodgelens.sources import readers, store

TABLES = {
    "listings": (schemas.LISTINGS_RAW, readers.parse_listings),
    "calendar": (schemas.CALENDAR_RAW, readers.parse_calendar),
    "reviews": (schemas.REVIEWS, lambda raw: raw),
}


def _amount(df: DataFrame, name: str) -> Column:
    """What a column's values add up to: numbers, true flags, or characters of text."""
    value, kind = F.col(f"`{name}`"), df.schema[name].dataType
    if name in numeric_columns(df):
        return value.cast("double")
    if isinstance(kind, T.BooleanType):
        return value.cast("int").cast("double")
    return F.length(value).cast("double") if isinstance(kind, T.StringType) else F.lit(None).cast("double")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, filled and distinct values, and their total.

    All columns are profiled in one pass.  Values are counted by a 128-bit
    hash, so that long texts aren't shuffled to tell them apart.
    """
    values = F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(f"`{c}`").isNotNull().alias("filled"), F.xxhash64(f"`{c}`").alias("h1"),
        F.xxhash64(F.lit(1), f"`{c}`").alias("h2"), _amount(df, c).alias("amount")) for c in df.columns))
    counted = df.select(F.inline(values)).groupBy("column_name", "filled", "h1", "h2").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("filled"), F.col("n"))), F.lit(0)).alias("filled_count"),
        F.count(F.when(F.col("filled"), 1)).alias("distinct_count"), F.sum("amount").alias("total"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def ingest_csv_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Store the folder's ``listings.csv``, ``calendar.csv`` and ``reviews.csv`` as typed tables and profile them.

    Columns are matched by header name.  Undeclared ones are kept, as numbers
    if all their values are.  Listings without their required columns are
    refused before anything is stored.
    """
    read = {name: parse(readers.read_csv_file(spark, f"{folder.rstrip('/')}/{name}.csv", schema)) for name, (schema, parse) in TABLES.items()}
    missing = set(schemas.REQUIRED_LISTING_COLUMNS) - set(readers.as_stored(spark, f"{folder.rstrip('/')}/listings.csv", "csv").columns)
    if missing:
        raise ValueError(f"listings.csv lacks the columns {', '.join(sorted(missing))}")
    profiles = None
    for name, table in read.items():
        path = table_path(target, name)
        store.replace_table(table, path)
        found = profile_columns(spark.read.schema(table.schema).parquet(path), name)
        profiles = found if profiles is None else profiles.unionByName(found)
    return profiles
