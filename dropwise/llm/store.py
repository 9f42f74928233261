"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.session import new_folder

SMALL_ROWS = 250_000


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(kept: DataFrame, entries: Column | None = None) -> DataFrame:
    """Mark a written table of short rows for broadcast if it has at most SMALL_ROWS; others are joined by shuffle.

    Where rows hold lists, ``entries`` is the length that counts for each.
    """
    size = kept.count() if entries is None else kept.agg(F.coalesce(F.sum(entries + 1), F.lit(0))).first()[0]
    return F.broadcast(kept) if size <= SMALL_ROWS else kept


def unused_name(df: DataFrame, name: str) -> str:
    """The name with as many underscores behind it as make it differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def expect_texts(spark: SparkSession) -> None:
    """Hand rows to Python a thousand at a time, since each may hold a long text."""
    spark.conf.set(BATCH_ROWS, "1000")
