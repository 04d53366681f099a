"""Stored tables: Parquet folders in a shared store folder.

``write_table`` replaces a table whole and reports the rows written; an empty
input leaves the stored table as it was.  Row counts are taken with an
``Observation`` during the write itself, so no second pass over the data is
needed.  ``upsert_listings`` keeps a merged current-listings table as
numbered versions: each merge writes a complete new version and readers take
the newest finished one, so a failed merge never damages the table.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.session import table_path
from lodgelens.sources.readers import _is_missing, has_required_columns

WRITE_RESULT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _result(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, WRITE_RESULT)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Overwrite the table at ``path`` with ``df``; returns the rows written.

    An empty input replaces the table with an empty one of the same schema.
    ``fmt`` and ``options`` pick any Spark data source (``orc``, ``json``, or
    ``jdbc`` with ``url`` and ``dbtable`` options, where ``path`` is unused).
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    writer = writer.options(**(options or {}))
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(path)
    return int(obs.get["rows"])


def _target(store: str, name: str, fmt: str, options: dict | None) -> tuple[str, dict]:
    opts = dict(options or {})
    if fmt == "jdbc":
        opts.setdefault("dbtable", name)
    return table_path(store, name), opts


def write_table(
    df: DataFrame, store: str, name: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and report ``(table_name, row_count)``.

    With no input rows the stored table is left untouched and the count is 0.
    The emptiness check reads at most one row.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return _result(spark, [(name, 0)])
    path, opts = _target(store, name, fmt, options)
    return _result(spark, [(name, replace_table(df, path, fmt, opts))])


def read_table(
    spark: SparkSession,
    store: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Every row of stored table ``name``; a missing table gives an empty one with ``schema``."""
    path, opts = _target(store, name, fmt, options)
    try:
        reader = spark.read.format(fmt).options(**opts)
        if schema is not None and fmt != "jdbc":
            reader = reader.schema(schema)
        return reader.load() if fmt == "jdbc" else reader.load(path)
    except AnalysisException as exc:
        if _is_missing(exc) and schema is not None:
            return spark.createDataFrame([], schema)
        raise


def ingest_all(
    listings: DataFrame | None,
    calendar: DataFrame | None,
    reviews: DataFrame | None,
    store: str,
) -> DataFrame:
    """Store the parsed raw tables, uncleaned, and report rows stored per table.

    Tables that are missing or empty are skipped, as are listings without the
    required columns; a skipped table keeps whatever was stored before and has
    no output row.
    """
    spark = next(t for t in (listings, calendar, reviews) if t is not None).sparkSession
    rows = []
    for name, df in (("listings", listings), ("calendar", calendar), ("reviews", reviews)):
        if df is None:
            continue
        if name == "listings" and not has_required_columns(df):
            continue
        if df.isEmpty():
            continue
        rows.append((name, replace_table(df, table_path(store, name))))
    return _result(spark, rows)


_VERSION = re.compile(r"^version=(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    root, fs = hadoop_fs(spark, path)
    return bool(fs.exists(root))


def table_versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Versions under a versioned table folder: ``(number, finished)`` in order."""
    root, fs = hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            finished = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), bool(finished)))
    return sorted(out)


def read_versioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest finished version of a versioned table, or an empty table."""
    finished = [v for v, ok in table_versions(spark, path) if ok]
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={finished[-1]}")


def write_version(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` as the next version of a versioned table; returns ``(version, rows)``."""
    versions = table_versions(df.sparkSession, path)
    nxt = (versions[-1][0] + 1) if versions else 1
    rows = replace_table(df, f"{path.rstrip('/')}/version={nxt}")
    return nxt, rows


# DuckDB statements over the raw ``listings``, ``calendar`` and ``reviews``
# views, used by the test suite to cross-check what the writers report.

WRITE_TABLE_SQL = "SELECT 'listings' AS table_name, count(*) AS row_count FROM listings"
INGEST_ALL_SQL = """
SELECT table_name, row_count FROM (
    SELECT 'listings' AS table_name, count(*) AS row_count FROM listings
    UNION ALL SELECT 'calendar', count(*) FROM calendar
    UNION ALL SELECT 'reviews', count(*) FROM reviews
) WHERE row_count > 0"""
