"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import ensure_checkpoint_dir

ROW_NUMBER = "_row_number"
#: A key in more than one of so many rows is common.
COMMON_KEYS = 10_000
#: Folders of the tables that this process has stored and not removed.
_stored_folders: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and Spark
    plans joins from their true size.  The folder is removed when the driver's
    JVM ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    _stored_folders.append(path)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def discard_stored(needed: DataFrame) -> None:
    """Remove the tables that this process has stored, except those that ``needed`` reads.

    For a series of steps whose results are written out one by one: what an
    earlier step stored on the way is of no more use then.
    """
    context = needed.sparkSession.sparkContext
    files = needed.inputFiles()
    for path in list(_stored_folders):
        if not any(path.rsplit("/", 1)[1] in file for file in files):
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
            _stored_folders.remove(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def rows_with_ids(table: DataFrame, key: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``table`` whose ``key`` is in the only column of ``ids``; a NULL key matches NULL.

    Ids grow with the table, so both sides are dealt by key at any size.
    """
    wanted = ids.toDF("_wanted").hint("shuffle_hash")
    return table.join(wanted, table[key].eqNullSafe(wanted["_wanted"]), how)


def join_common_apart(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join with a table that has one row a key and in ``count`` the number of ``rows`` with it.

    Keys that more than one in ``COMMON_KEYS`` rows have, of which there can be
    no more than that, go to every task, so their rows stay where they are.
    """
    lookup = lookup.withColumn("_common", F.col(count) * COMMON_KEYS > lookup.agg(F.sum(count)).scalar())
    common, others = (lookup.filter(which).drop("_common") for which in ("_common", "not _common"))
    apart = rows.join(F.broadcast(common.select(keys)), keys, "left_anti").join(others, keys)
    return rows.join(F.broadcast(common), keys).unionByName(apart)


def with_row_key(table: DataFrame, key: str) -> tuple[DataFrame, str]:
    """The rows and the name of a column that tells them apart.

    That is ``key`` where its values are unique.  Where some repeat or are
    missing, the rows are stored with a number each, in column ``ROW_NUMBER``.
    """
    rows = table.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"))
    if rows.filter("_key is null or _rows > 1").isEmpty():
        return table, key
    return stored(table.withColumn(ROW_NUMBER, F.monotonically_increasing_id()), "numbered"), ROW_NUMBER


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()
