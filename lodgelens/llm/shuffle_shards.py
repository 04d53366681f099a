"""Random order for a corpus larger than memory, in shards of equal length.

The first pass scatters records over buckets by a seeded hash of the whole
record.  Each bucket fits in memory, and the second pass shuffles it there by
Fisher-Yates.  Buckets laid end to end are one random order of the corpus,
which is dealt out to the shards in turn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

BUCKET_BYTES = 32 * 2**20
#: Beyond so many buckets they grow instead: the table of their starts goes to every task.
MOST_BUCKETS = 1_000_000
ROW_BYTES = 64


def _shuffled(seed: int) -> Callable[[pa.Table], pa.Table]:
    def shuffle(bucket: pa.Table) -> pa.Table:
        """The bucket's records in an order that depends on the seed and the records alone."""
        bucket = bucket.take(pc.sort_indices(bucket, sort_keys=[("_scatter", "ascending")]))
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket.column("_bucket")[0].as_py()]).shuffle(order)
        place = pa.array(np.arange(len(bucket)), pa.int64())
        return bucket.take(pa.array(order)).drop_columns(["_scatter"]).append_column("_place", place)

    return shuffle


def _number_copies(records: DataFrame) -> DataFrame:
    """The same records; where some are equal in every column, ``_copy`` counts the further ones from 1.

    Equal records are counted and spread out again, so they never gather in one
    task.  ``_copy`` is NULL for the first, which leaves its hash as it is.
    """
    copies = records.groupBy(F.xxhash64(*(records[c] for c in records.columns)).alias("_hash")).agg(F.count("*").alias("_copies"))
    if copies.filter("_copies > 1").isEmpty():
        return records
    counted = records.groupBy(*(records[c] for c in records.columns)).agg(F.count("*").alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    return numbered.withColumn("_copy", F.nullif("_copy", F.lit(0))).drop("_copies")


def shuffle_into_shards(
    records: DataFrame, text_col: str = "text", shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All records and columns, plus ``shard`` and ``slot``, their place in it.

    Shard lengths differ by one record at most and slots count from 0 without
    gaps.  The same records and seed give the same result, however they are
    partitioned.  Records that are equal in every column spread over the
    buckets like any others.  ``text_col`` is the column that makes up most of a
    record; NULLs are fine in all columns, an empty table stays empty.
    """
    weight = F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES
    buckets = min(MOST_BUCKETS, 1 + int(records.agg(F.sum(weight)).first()[0] or 0) // bucket_bytes)
    numbered = _number_copies(records)
    scattered = numbered.withColumn("_scatter", F.xxhash64(F.lit(seed), *(numbered[c] for c in numbered.columns))).drop("_copy")
    scattered = scattered.withColumn("_bucket", F.pmod("_scatter", F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # ``MOST_BUCKETS`` rows at most.
    starts = scattered.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    fields = [f for f in scattered.schema if f.name != "_scatter"]
    schema = T.StructType([*fields, T.StructField("_place", T.LongType())])
    shuffled = scattered.groupBy("_bucket").applyInArrow(_shuffled(seed), schema).join(F.broadcast(starts), "_bucket")
    index = F.col("_start") + F.col("_place")
    return shuffled.withColumns({"shard": (index % shards).cast("int"), "slot": F.floor(index / shards)}).drop("_bucket", "_place", "_start")


def write_shards(sharded: DataFrame, path: str, shards: int = 16) -> None:
    """Write one folder of Parquet files per shard, records in slot order."""
    parts = sharded.repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot")
    parts.write.partitionBy("shard").parquet(path)
