"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every job here benefits from: adaptive execution re-plans joins
#: (runtime broadcast of small sides, skew splitting) and coalesces shuffle
#: partitions once real sizes are known.  On a cluster, also size
#: ``spark.sql.shuffle.partitions`` to the data (a few thousand for tens of
#: terabytes; adaptive execution merges the small ones) and raise
#: ``spark.sql.files.maxPartitionBytes`` so the calendar scan has fewer,
#: larger tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Checkpointed intermediate tables are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lodgelens", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster the session normally comes from ``spark-submit``; this helper
    is for local runs and tests, where the driver JVM is the only executor and
    its heap (``driver_memory``) bounds every hash table.  The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a session without one (a local run or a test) gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lodgelens-checkpoint-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over all shuffle partitions.

    Adaptive execution merges partitions with few rows.  Before a step that makes many rows of each, they must stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for stored tables and stream state."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "lodgelens", *parts])


def table_path(folder: str, name: str) -> str:
    """Location of a stored table inside a store folder."""
    return os.path.join(folder, name) if "://" not in folder else folder.rstrip("/") + "/" + name
