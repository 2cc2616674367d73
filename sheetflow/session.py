"""Session helpers: a tuned local session, the shared checkpoint folder, scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "sheetflow",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    AQE re-plans joins at run time (broadcast when a side measures small,
    split skewed partitions such as the house that enters a tenth of all
    races), timestamps are UTC, and the web UI stays off.  With ``master``
    None the master comes from the submitting environment (a cluster).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only if unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local-mode session without the setting gets a fresh
    temporary folder, which is what tests and single-machine runs need.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetflow-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sheetflow jobs")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a job's own output."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/sheetflow-{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(df: DataFrame, rows_each: int = 500_000) -> int:
    """How many tasks give each about ``rows_each`` rows of ``df``, and no fewer than the session's shuffles have.

    Spark splits a shuffle into a fixed number of parts, so a task's memory would otherwise grow with the tables.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_each))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch path and read back, so that Spark knows its true size in later joins.

    A checkpoint keeps the size estimated from the plan before it, which multiplies in iterative jobs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
