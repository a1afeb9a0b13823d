"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "emberline.work.dir"
STATE_DIR_CONF = "emberline.state.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "emberline", checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster one.

    AQE re-plans joins and coalesces shuffle partitions at run time; the UI
    is off.  ``checkpoint_dir`` is only applied when the session has none,
    so a cluster-provided shared folder always wins.
    """
    parts = shuffle_partitions or max(cores, 1)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's shared checkpoint folder."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job outputs.

    ``emberline.work.dir`` wins, then ``spark.checkpoint.dir``.  Only a
    local-mode session with neither gets a fresh folder of its own (its
    disk is the whole cluster's); a cluster session must name a shared one.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if base:
        return base
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="emberline-")
    spark.conf.set(CHECKPOINT_CONF, base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs inside the shared folder.

    Each call gets a new sub-folder so concurrent runs never overwrite each
    other.
    """
    return os.path.join(shared_dir(spark), "emberline", f"{name}-{uuid.uuid4().hex[:12]}")


def state_dir(spark: SparkSession, name: str) -> str:
    """The folder of a table that runs keep adding to.

    ``emberline.state.dir`` names a lasting folder, in which the next run goes
    on where the last one ended.  Without it each run starts anew.
    """
    base = spark.conf.get(STATE_DIR_CONF, None)
    return os.path.join(base, name) if base else work_dir(spark, name)


def checkpoint(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This fixes what was computed, so that later steps agree with each other
    and a lost executor costs no more than the step it worked on.  Unlike a
    checkpoint it is compressed, and later steps read only the columns they use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def folders_at_once(spark: SparkSession, most: int = 32) -> AbstractContextManager[None]:
    """Let a task write to so many folders of a partitioned table at a time.

    Otherwise each task first sorts all of its rows by folder, in memory that
    grows with the task.  It still does so once it meets more folders.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most)


def batch_bytes(spark: SparkSession, most: int = 1 << 21) -> AbstractContextManager[None]:
    """Let an Arrow batch that goes to a Python worker hold about so many bytes at most.

    Batches otherwise end by rows, and 10,000 texts or packed sets fill much
    memory outside the heap, once in the executor and once in the worker.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", most)
