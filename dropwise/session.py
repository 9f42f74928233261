"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the run-time settings every job relies on.

    Timestamps are read and written in UTC, and adaptive execution stays on
    so that skewed joins are split and small shuffles are coalesced at run
    time. Tables with many partition folders are listed by a few tasks for each
    core instead of one for each folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder where jobs keep their tables, staging and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own, which is
    then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="dropwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A unique folder name under the workspace for one run of one job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    """The run's start time, with its zone, so that Spark reads it alike on any machine."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def as_utc(time: _dt.datetime) -> _dt.datetime:
    """A time with its zone; one without a zone is taken as UTC."""
    return time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)


@contextlib.contextmanager
def conf(spark: SparkSession, key: str, value: str):
    """Set a run-time SQL setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
