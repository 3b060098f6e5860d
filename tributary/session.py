"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and Arrow on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tributary")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (running totals, de-duplicated ids) grows with the data:
        # keep it in RocksDB on local disk with changelog checkpoints, not on the heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write published tables, quarantine tables and stream checkpoints
    below it, so that every executor (and a restarted job) sees them.  A
    local-mode session without the setting gets a fresh temporary folder,
    which its executors share because they run in the same process; any other
    session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext expose only the conf
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
        if not root and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(table: DataFrame, rows: int = 1_000_000) -> int:
    """How many tasks to deal a stored table's rows over, so that each gets about ``rows`` of them at most."""
    return max(shuffle_partitions(table.sparkSession), -(-table.count() // rows))


SCRATCH_DATABASE = "tributary_scratch"


def scratch_database(spark: SparkSession) -> str:
    """A catalog database for intermediate tables, stored below the checkpoint root.

    Keeping intermediate tables there leaves the user's own databases untouched.
    """
    location = f"{checkpoint_root(spark)}/{SCRATCH_DATABASE}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SCRATCH_DATABASE} LOCATION '{location}'")
    return SCRATCH_DATABASE
