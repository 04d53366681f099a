"""Streaming versions of the calendar and review aggregates.

Each job reads new files of a table as they arrive, keeps running sums and
counts per key in Spark's state store, and emits the changed keys of every
micro-batch (update mode).  A ``foreachBatch`` sink writes each batch's rows
to its own ``batch_id=N`` folder, overwriting that folder on a retry, so a
replayed batch after a failure or restart never double counts.  The current
result is the newest row per key across batches.

There is no watermark: rows that arrive late (out of date order, at the end
of the file) are folded into their listing or week like any other row, and
the state kept is one row per key.  Progress (source offsets and state) is
saved in the checkpoint folder, so a restart resumes where it stopped.

With ``available_now=False`` the jobs return the running query instead of a
result; ``latest_per_key`` reads the sums and counts so far meanwhile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodgelens import schemas
from lodgelens.operators.reviews import months_active
from lodgelens.operators.workbook import WEEK_RANGE, week_start
from lodgelens.sources.readers import parse_calendar
from lodgelens.sources.store import hadoop_fs


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` (a path or pattern) matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return write


def run_update_stream(aggregated: DataFrame, output: str, checkpoint: str, available_now: bool = True, timeout=None):
    """Run an aggregating stream into the batch log at ``output``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the handle is returned.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        return query
    return writer.start()


def _finished_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``N`` of finished sub-folders ``{prefix}N`` (holding ``_SUCCESS``)."""
    root, fs = hadoop_fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def _is_hidden(path: str) -> bool:
    """Whether Spark's readers pass over the file: markers such as ``_SUCCESS`` and unfinished writes."""
    return any(part.startswith((".", "_")) and "=" not in part for part in path.split("/"))


def progress_folder(spark: SparkSession, source: str, work: str, keep_removed: bool = False) -> str:
    """Where the stream over ``source`` (a path or pattern) keeps its progress, under ``work``.

    Files that were added are read on top of what the stream has.  When a file
    it has read was replaced or removed, its rows are counted already and
    cannot be taken back, so the stream starts over in a new folder.  With
    ``keep_removed`` the rows of removed files stay counted, for tables whose
    older files are archived elsewhere.
    """
    root, fs = hadoop_fs(spark, source)
    found = {}
    for match in fs.globStatus(root) or []:
        top, files = match.getPath().toString(), fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            path = file.getPath().toString()
            if not _is_hidden(path.removeprefix(top)):
                found[path] = f"{file.getLen()} {file.getModificationTime()}"
    runs = _finished_children(spark, work, "files=")
    run = runs[-1] if runs else 0
    seen = dict(spark.read.parquet(f"{work}/files={run}").collect()) if runs else {}
    if any(found.get(path, stamp if keep_removed else None) != stamp for path, stamp in seen.items()):
        run, seen = run + 1, {}
    if found.items() - seen.items():
        spark.createDataFrame([*(seen | found).items()], "path string, stamp string").write.mode("overwrite").parquet(f"{work}/files={run}")
    return f"{work}/run={run}"


def latest_per_key(
    spark: SparkSession, output: str, keys: list[str], schema: T.StructType, compact_every: int = 50
) -> DataFrame:
    """Newest emitted row per key across the batch log at ``output``.

    Only batches after the newest snapshot are read, on top of that snapshot.
    When more than ``compact_every`` batches have accumulated since, a new
    snapshot is written first, so reading the current state stays
    proportional to the state, not to the stream's history.
    """
    fields = [f.name for f in schema.fields if f.name not in keys]
    log_schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    snapshots_dir = output.rstrip("/") + "_snapshots"

    def current() -> tuple[DataFrame, int, int]:
        """The merged rows, how many batches they took beyond the snapshot, and the last of these."""
        snaps = _finished_children(spark, snapshots_dir, "upto=")
        upto = snaps[-1] if snaps else -1
        batches = [b for b in _finished_children(spark, output, "batch_id=") if b > upto]
        parts = []
        if snaps:
            parts.append(spark.read.schema(log_schema).parquet(f"{snapshots_dir}/upto={upto}"))
        if batches:
            paths = [f"{output.rstrip('/')}/batch_id={b}" for b in batches]
            parts.append(spark.read.schema(log_schema).option("basePath", output).parquet(*paths))
        if not parts:
            return spark.createDataFrame([], log_schema), 0, upto
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = F.max_by(F.struct(*fields, "batch_id"), F.col("batch_id"))
        merged = log.groupBy(*keys).agg(newest.alias("r")).select(
            *keys, *[F.col("r")[f].alias(f) for f in fields], F.col("r")["batch_id"].alias("batch_id")
        )
        return merged, len(batches), max([upto, *batches])

    merged, pending, last = current()
    if pending > compact_every:
        merged.write.mode("overwrite").parquet(f"{snapshots_dir}/upto={last}")
        merged, _, _ = current()
    return merged.select(*keys, *fields)


_OCCUPANCY_STATE = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("open_nights", T.LongType()),
        T.StructField("price_sum", T.DoubleType()),
        T.StructField("priced", T.LongType()),
        T.StructField("calendar_days", T.LongType()),
    ]
)


def calendar_occupancy_stream(
    spark: SparkSession,
    source: str,
    work: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Keep per-listing occupancy and calendar price current as calendar files arrive.

    Returns the current result: one row per listing with ``occupancy_rate``,
    ``avg_calendar_price`` and ``calendar_days``, equal to the batch
    aggregate over every row seen, repeats and late rows included.
    """
    cal = parse_calendar(stream_table(spark, source, schemas.CALENDAR_RAW, file_glob, max_files_per_trigger))
    agg = cal.groupBy("listing_id").agg(
        F.count("available").alias("flagged"),
        F.coalesce(F.sum(F.col("available").cast("long")), F.lit(0)).alias("open_nights"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("calendar_days"),
    )
    output = f"{work.rstrip('/')}/output"
    query = run_update_stream(agg, output, f"{work.rstrip('/')}/checkpoint", available_now)
    if not available_now:
        return query
    state = latest_per_key(spark, output, ["listing_id"], _OCCUPANCY_STATE)
    return state.select(
        "listing_id",
        F.when(F.col("flagged") > 0, F.lit(1.0) - F.col("open_nights") / F.col("flagged")).alias("occupancy_rate"),
        F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced")).alias("avg_calendar_price"),
        "calendar_days",
    )


_WEEK_STATE = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def weekly_revenue_stream(
    spark: SparkSession,
    source: str,
    listings: DataFrame,
    work: str,
    file_glob: str = "*.parquet",
    week_range=WEEK_RANGE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Running sum of calendar price per week over listing-nights, late rows folded in.

    The stream keeps one sum per listing and week, whether the listing is known
    or not.  These sums meet ``listings`` (one row per id with its number of
    stored rows, so a listing stored twice counts twice) when the result is
    read, so listings may be added, repeated or removed between runs.
    """
    first, last = week_range
    last_night = (dt.date.fromisoformat(last) + dt.timedelta(days=6)).isoformat()
    cal = parse_calendar(stream_table(spark, source, schemas.CALENDAR_RAW, file_glob, max_files_per_trigger))
    cal = cal.filter(F.col("date").between(F.lit(first).cast("date"), F.lit(last_night).cast("date")))
    cal = cal.withColumn("week_start", week_start()).filter(
        F.col("week_start").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )
    agg = cal.groupBy("listing_id", "week_start").agg(F.sum("price").alias("revenue"))
    output = f"{work.rstrip('/')}/output"
    query = run_update_stream(agg, output, f"{work.rstrip('/')}/checkpoint", available_now)
    if not available_now:
        return query
    state = latest_per_key(spark, output, ["listing_id", "week_start"], _WEEK_STATE)
    copies = listings.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    joined = state.join(copies, state["listing_id"] == copies["id"], "inner")
    return joined.groupBy("week_start").agg(F.sum(F.col("revenue") * F.col("copies")).alias("revenue")).orderBy("week_start")


_REVIEW_STATE = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("first_review", T.DateType()),
        T.StructField("last_review", T.DateType()),
    ]
)


def review_activity_stream(
    spark: SparkSession,
    source: str,
    work: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Keep per-listing review activity current as review files arrive."""
    reviews = stream_table(spark, source, schemas.REVIEWS, file_glob, max_files_per_trigger)
    agg = reviews.groupBy("listing_id").agg(
        F.count("id").alias("review_count"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )
    output = f"{work.rstrip('/')}/output"
    query = run_update_stream(agg, output, f"{work.rstrip('/')}/checkpoint", available_now)
    if not available_now:
        return query
    state = latest_per_key(spark, output, ["listing_id"], _REVIEW_STATE)
    return state.withColumn("months_active", months_active()).withColumn(
        "review_frequency", F.col("review_count") / F.col("months_active")
    )


_SCORED = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("listing_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("reviewer_id", T.LongType()), T.StructField("score", T.LongType()),
])


def scored_review_stream(
    spark: SparkSession,
    reviews: str,
    scores: str,
    work: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Join reviews and scores that arrive separately, each pair stored once.

    Either side may come first, however much later the other follows: there is
    no watermark, and the saved state keeps one narrow row for each review and
    score, without comments.  Copies on either side count once.  Results are
    appended to Parquet files together with the progress, so a restart neither
    loses nor repeats a row.
    """
    left = stream_table(spark, reviews, schemas.REVIEWS, file_glob, max_files_per_trigger).select(
        F.col("id").alias("review_id"), "listing_id", "date", "reviewer_id").dropDuplicates(["review_id"])
    right = stream_table(spark, scores, schemas.REVIEW_SCORES, file_glob, max_files_per_trigger).filter(
        "score is not null").dropDuplicates(["review_id"])
    output, checkpoint = (f"{work.rstrip('/')}/{name}" for name in ("output", "checkpoint"))
    writer = left.join(right, "review_id").writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start(output)
    writer.trigger(availableNow=True).start(output).awaitTermination()
    return spark.read.schema(_SCORED).parquet(output)


# DuckDB statement over the raw tables, used by the test suite to cross-check
# the stream's final result.

SCORED_REVIEW_STREAM_SQL = """
SELECT DISTINCT r.id AS review_id, r.listing_id, r.date, r.reviewer_id, s.score
FROM reviews r JOIN review_scores s ON s.review_id = r.id WHERE s.score IS NOT NULL"""
