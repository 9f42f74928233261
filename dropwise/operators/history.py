"""Row history of a keyed table, readable as of a version or a time.

The history keeps every state of every key as a row with ``valid_from`` and
``valid_to`` version numbers (``valid_to`` NULL while current), as a type-2
slowly changing dimension does. A loads table lists each version with its
load time and operation, and whether the version can still be read.

Open rows lie in a table partitioned like the one they describe, closed rows in
one partitioned by the version that closed them. Recording a version rewrites
only the partitions it changes and adds one of closed rows; expiry drops
partitions. A version counts once its load is listed: what a run that stopped
early wrote is taken back by the next one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import changes
from dropwise.session import as_utc
from dropwise.sources import tables

LOADS_SCHEMA = "version int, loaded_at timestamp, operation string, readable boolean"
VALIDITY = ("valid_from", "valid_to")


def history_bootstrap(df: DataFrame, version: int = 0) -> DataFrame:
    """Adopt a table as the first version: every row open from ``version``."""
    return df.withColumn("valid_from", F.lit(version).cast("int")).withColumn(
        "valid_to", F.lit(None).cast("int"))


def history_changes(open_rows: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The history rows that a new snapshot leaves of the open rows.

    A key whose row is unchanged keeps it. A row that changed or is gone is
    closed by ``version``, and new states open with it. Columns compare NULL-safely.
    """
    columns = snapshot.columns
    o = open_rows.select(*columns, "valid_from", F.lit(True).alias("_o")).alias("o")
    s = snapshot.select(*columns, F.lit(True).alias("_s")).alias("s")
    equal = lambda names: reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) for c in names], F.lit(True))
    old, new = F.col("_o").isNotNull(), F.col("_s").isNotNull()
    same = old & new & equal([c for c in columns if c not in keys])
    state = lambda side, valid_from, valid_to: F.struct(
        *[F.col(f"{side}.{c}").alias(c) for c in columns], valid_from.cast("int").alias("valid_from"), valid_to.cast("int").alias("valid_to"))
    this, none, since = F.lit(version), F.lit(None), F.col("o.valid_from")
    states = F.array(
        F.when(old, state("o", since, F.when(~same, this))),
        F.when(new & ~same, state("s", this, none)))
    return o.join(s, equal(keys), "full_outer").select(F.explode(F.array_compact(states)).alias("_row")).select("_row.*")


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """The rows valid at ``version``, without the validity columns."""
    v = F.lit(version)
    rows = history.filter((F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (F.col("valid_to") > v)))
    return rows.drop(*VALIDITY)


class RowHistory:
    """The history of one table, stored in three tables whose names begin with ``name``."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str], partition_by: str):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = partition_by
        self.open_table, self.closed_table, self.loads_table = (f"{name}_{part}" for part in ("open", "closed", "loads"))

    def loads(self) -> DataFrame:
        return self.spark.table(self.loads_table)

    def _versions(self) -> list[tuple]:
        # one small row per version; collected times are in the machine's own zone
        return sorted((v, t.astimezone(_dt.timezone.utc), op, ok) for v, t, op, ok in self.loads().collect())

    def last_version(self) -> int:
        return max(v[0] for v in self._versions())

    def history(self) -> DataFrame:
        """All states up to the last listed version."""
        last = self.last_version()
        rows, closed = self.spark.table(self.open_table), self.spark.table(self.closed_table)
        current = rows.filter(F.col("valid_from") <= last).withColumn("valid_to", F.lit(None).cast("int"))
        early = closed.filter(F.col("valid_to") > last)
        if not early.isEmpty():  # closed by a run that stopped early, which may have left the open row, too
            reopened = early.filter(F.col("valid_from") <= last).withColumn("valid_to", F.lit(None).cast("int"))
            current = current.unionByName(reopened).dropDuplicates(self.keys)
        return current.unionByName(closed.filter(F.col("valid_to") <= last))

    def bootstrap(self, df: DataFrame, loaded_at: _dt.datetime, operation: str = "WRITE") -> None:
        """Adopt an existing table as version 0."""
        first = history_bootstrap(df)
        tables.save_table(first.drop("valid_to"), self.open_table, [self.partition_by])
        tables.save_table(first.limit(0), self.closed_table, ["valid_to"])
        tables.save_table(self._load_rows([(0, as_utc(loaded_at), operation, True)]), self.loads_table)

    def _load_rows(self, rows: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame(rows, LOADS_SCHEMA)

    def _replace_open(self, staged: DataFrame, partitions: DataFrame) -> None:
        """Give these partitions of the open table the staged open rows that lie in them."""
        rows = tables.touched_partitions(staged.filter("valid_to is null").drop("valid_to"), partitions, [self.partition_by])
        emptied = set(tables.partition_values(partitions, self.partition_by)) - set(tables.partition_values(rows, self.partition_by))
        tables.overwrite_partitions(rows, self.open_table, [self.partition_by])
        tables.drop_partitions(self.spark, self.open_table, self.partition_by, sorted(emptied, key=lambda v: (v is None, v or 0)))

    def _take_back(self) -> None:
        """Undo what a run wrote that stopped before its version was listed."""
        last = self.last_version()
        early = [self.spark.table(t).filter(F.col(c) > last) for t, c in ((self.open_table, "valid_from"), (self.closed_table, "valid_to"))]
        partitions = tables.stage(early[0].select(self.partition_by).union(early[1].select(self.partition_by)).distinct(), "history")
        if partitions.isEmpty():
            return
        closers = tables.partition_values(early[1], "valid_to")
        self._replace_open(tables.stage(tables.touched_partitions(self.history(), partitions, [self.partition_by]), "history"), partitions)
        tables.drop_partitions(self.spark, self.closed_table, "valid_to", closers)

    def record(self, snapshot: DataFrame, loaded_at: _dt.datetime, operation: str, partitions: DataFrame | None = None) -> int:
        """Record a new snapshot of the table as the next version.

        With ``partitions`` the snapshot covers only those, and only they are read.
        """
        self._take_back()
        version = self.last_version() + 1
        current = self.spark.table(self.open_table)
        if partitions is not None:
            current = tables.touched_partitions(current, partitions, [self.partition_by])
        staged = tables.stage(history_changes(current, snapshot, self.keys, version), "history")
        changed = staged.filter((F.col("valid_from") == version) | F.col("valid_to").isNotNull()).select(self.partition_by).distinct()
        tables.overwrite_partitions(staged.filter("valid_to is not null"), self.closed_table, ["valid_to"])
        self._replace_open(staged, changed)
        tables.append_rows(self._load_rows([(version, as_utc(loaded_at), operation, True)]), self.loads_table)
        return version

    def upsert(self, batch: DataFrame, loaded_at: _dt.datetime, operation: str = "MERGE") -> int:
        """Record rows that replace those with their keys and leave all others, as the next version."""
        self._take_back()
        batch = tables.stage(batch, "history")
        partitions = batch.select(self.partition_by).distinct()
        current = tables.touched_partitions(self.spark.table(self.open_table).drop("valid_from"), partitions, [self.partition_by])
        return self.record(changes.merge_upsert(current, batch, self.keys), loaded_at, operation, partitions)

    def _check_readable(self, version: int) -> None:
        versions = {v[0]: v for v in self._versions()}
        if version not in versions:
            raise ValueError(f"version {version} does not exist (versions {sorted(versions)})")
        if not versions[version][3]:
            raise ValueError(f"version {version} is older than the retention horizon and cannot be read")

    def as_of_version(self, version: int) -> DataFrame:
        self._check_readable(version)
        return as_of_version(self.history(), version)

    def version_at(self, ts: _dt.datetime) -> int:
        """The last version loaded at or before ``ts``."""
        earlier = [v[0] for v in self._versions() if v[1] <= as_utc(ts)]
        if not earlier:
            raise ValueError(f"no version was loaded at or before {ts}")
        return max(earlier)

    def as_of_timestamp(self, ts: _dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(ts))

    def summary(self) -> DataFrame:
        """Per version: load time, operation, rows added and rows removed."""
        h = self.history()
        added = h.groupBy(F.col("valid_from").alias("version")).agg(F.count(F.lit(1)).alias("rows_added"))
        removed = h.filter(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("version")).agg(
            F.count(F.lit(1)).alias("rows_removed"))
        return (
            self.loads().join(added, "version", "left").join(removed, "version", "left")
            .select("version", "loaded_at", "operation",
                    F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
                    F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"))
        )

    def restore(self, version: int, loaded_at: _dt.datetime) -> int:
        """Bring back rows deleted since ``version``, leaving current rows alone."""
        old = self.as_of_version(version)
        current = self.as_of_version(self.last_version())
        restored = changes.merge_insert_only(current, old.select(*current.columns), self.keys)
        return self.record(restored, loaded_at, "RESTORE")

    def expire(self, now: _dt.datetime, retention_hours: float) -> DataFrame:
        """Discard closed rows whose closing version loaded before ``now - retention``.

        Versions that relied on a discarded row are marked unreadable in the
        loads table, so reading them fails instead of returning partial rows.
        """
        horizon = as_utc(now) - _dt.timedelta(hours=retention_hours)
        versions = self._versions()
        expired = [v[0] for v in versions if v[1] < horizon]
        if expired:
            rows = [(v, t, op, ok and v >= max(expired)) for v, t, op, ok in versions]
            tables.save_table(self._load_rows(rows), self.loads_table)
            tables.drop_partitions(self.spark, self.closed_table, "valid_to", expired)
        return self.history()
