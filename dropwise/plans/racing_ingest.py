"""Racing feeds from raw drops to processed tables.

Each of the eight feeds is described once (:data:`PROCESSING`): how its raw
columns map to processed names, whether it is a dimension replaced whole by
every drop or a fact upserted on its key into a table partitioned by
``race_id``. One function prepares any feed, one loads it.

:func:`rebuild_processed` states the same result declaratively: applying
upserts drop by drop leaves, per key, the row of the latest drop carrying it,
which Spark computes in one pass over all drops. Reports read that rebuild;
tests check it against the stored, incremental load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.timefmt import timestamp_from_date_and_time
from dropwise.operators import changes
from dropwise.sources import tables
from dropwise.sources.feeds import FEED_ORDER, FEEDS, StackedTables

LINEAGE = ("data_source", "file_date", "ingestion_date")


@dataclass(frozen=True)
class Processing:
    """How one raw feed becomes a processed table."""

    feed: str
    columns: tuple[tuple[str, str], ...]  # (processed name, raw column)
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    lineage: tuple[str, ...] = LINEAGE
    dedupe_first: tuple[tuple[str, ...], tuple[str, ...]] | None = None  # (group, order)
    derived: dict = field(default_factory=dict)

    @property
    def is_fact(self) -> bool:
        return bool(self.keys)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


PROCESSING: dict[str, Processing] = {
    "circuits": Processing(
        "circuits",
        (("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), *_same("name", "location", "country"),
         ("latitude", "lat"), ("longitude", "lng"), ("altitude", "alt")),
    ),
    "races": Processing(
        "races",
        (("race_id", "raceId"), ("race_year", "year"), ("round", "round"), ("circuit_id", "circuitId"),
         ("name", "name")),
        partition_by=("race_year",),
        lineage=("ingestion_date",),
        derived={"race_timestamp": "race_timestamp"},
    ),
    "constructors": Processing(
        "constructors",
        (("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"), *_same("name", "nationality")),
    ),
    "drivers": Processing(
        "drivers",
        (("driver_id", "driverId"), ("driver_ref", "driverRef"), *_same("number", "code"),
         ("name", "name"), *_same("dob", "nationality")),
        derived={"name": "full_name"},
    ),
    "results": Processing(
        "results",
        (("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), *_same("number", "grid", "position"),
         ("position_text", "positionText"), ("position_order", "positionOrder"),
         *_same("points", "laps", "time", "milliseconds"), ("fastest_lap", "fastestLap"), ("rank", "rank"),
         ("fastest_lap_time", "fastestLapTime"), ("fastest_lap_speed", "fastestLapSpeed")),
        keys=("result_id", "race_id"),
        partition_by=("race_id",),
        dedupe_first=(("race_id", "driver_id"), ("result_id",)),
    ),
    "pit_stops": Processing(
        "pit_stops",
        (("race_id", "raceId"), ("driver_id", "driverId"), *_same("stop", "lap", "time", "duration", "milliseconds")),
        keys=("race_id", "driver_id", "stop"),
        partition_by=("race_id",),
    ),
    "lap_times": Processing(
        "lap_times",
        (("race_id", "raceId"), ("driver_id", "driverId"), *_same("lap", "position", "time", "milliseconds")),
        keys=("race_id", "driver_id", "lap"),
        partition_by=("race_id",),
    ),
    "qualifying": Processing(
        "qualifying",
        (("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), *_same("number", "position", "q1", "q2", "q3")),
        keys=("qualify_id", "race_id"),
        partition_by=("race_id",),
    ),
}


def _derived(kind: str) -> Column:
    if kind == "full_name":
        # forename, one space, surname; NULL when either part is NULL
        return F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname"))
    if kind == "race_timestamp":
        return timestamp_from_date_and_time(F.col("date"), F.col("time"))
    raise ValueError(kind)


def prepare(raw: DataFrame, feed: str, data_source: str, file_date: str | Column, now: _dt.datetime | Column,
            unique_keys: bool = True, latest: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Rename, stamp lineage and dedupe one drop of one feed.

    ``file_date`` and ``now`` may be columns, so that many drops are prepared
    in one pass (see :func:`rebuild_processed`). With ``unique_keys`` each
    drop keeps one row per table key, as an upsert needs; with ``latest`` only
    the row of the last drop stays. ``columns`` names the fact columns wanted:
    only these and the keys are read and compared.
    """
    spec = PROCESSING[feed]
    stamp = {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": (file_date if isinstance(file_date, Column) else F.lit(file_date)).cast("string"),
        "ingestion_date": (now if isinstance(now, Column) else F.lit(now)).cast("timestamp"),
    }
    cols = []
    for out, src in spec.columns:
        kind = spec.derived.get(out)
        cols.append((_derived(kind) if kind else F.col(src)).alias(out))
    for out, kind in spec.derived.items():
        if out not in dict(spec.columns):
            cols.append(_derived(kind).alias(out))
    lineage = [stamp[c].alias(c) for c in spec.lineage]
    if feed == "races":
        # the races table keeps ingestion_date before the combined timestamp
        df = raw.select(*cols[:-1], *lineage, cols[-1])
    else:
        df = raw.select(*cols, *lineage)
    if not spec.is_fact:
        return df
    if columns is not None:
        needed = {*columns, *spec.keys, "file_date", *(c for part in spec.dedupe_first or () for c in part)}
        df = df.select(*[c for c in df.columns if c in needed])
    # Every dedupe key holds the partition column, so one shuffle on it serves
    # all the windows. Rows without it may be many: they are dealt by whole keys.
    known = reduce(and_, [F.col(c).isNotNull() for c in spec.partition_by])
    return _unique(df.filter(known).repartition(*spec.partition_by), spec, unique_keys, latest).unionByName(
        _unique(df.filter(~known), spec, unique_keys, latest))


def _unique(df: DataFrame, spec: Processing, unique_keys: bool, latest: bool) -> DataFrame:
    """One row per dedupe group and key of each drop, or of the last drop."""
    if spec.dedupe_first:
        group, order = spec.dedupe_first
        rest = [c for c in df.columns if c not in (*group, *order, "file_date")]
        df = changes.keep_first(df, [*group, "file_date"], [F.col(c).asc_nulls_first() for c in (*order, *rest)])
    if latest:
        rest = [c for c in df.columns if c not in (*spec.keys, "file_date")]
        return changes.keep_first(df, list(spec.keys), [F.col("file_date").desc(), *[F.col(c).asc_nulls_first() for c in rest]])
    return changes.keep_one_per_key(df, [*spec.keys, "file_date"]) if unique_keys else df


def rebuild_processed(source: StackedTables, feed: str, data_source: str = "", upto: str | None = None,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The processed table after every drop up to ``upto``, computed in one plan.

    Dimensions are the latest snapshot. For facts, each drop is prepared as
    its load would, and per key the row of the latest drop survives, which
    is what loading the drops one by one with upserts leaves behind.
    ``ingestion_date`` is NULL: no load ran. Reports name the fact ``columns``
    they use, so that the scan and the dedupe leave out all others.
    """
    none = F.lit(None).cast("timestamp")
    raw = source.read_all(feed)
    if not PROCESSING[feed].is_fact:
        return prepare(raw, feed, data_source, upto or "", none)
    if upto is not None:
        raw = raw.filter(F.col("file_date") <= F.lit(upto))
    return prepare(raw, feed, data_source, F.col("file_date"), none, latest=True, columns=columns)


class RacingWarehouse:
    """The processed and presentation databases of one racing warehouse.

    ``name`` prefixes both databases, so several warehouses can live in one
    catalog; ``root`` holds their files.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "racing"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.processed = f"{name}_processed"
        self.presentation = f"{name}_presentation"

    def table(self, name: str) -> str:
        return f"{self.processed}.{name}"

    def view(self, name: str) -> str:
        return f"{self.presentation}.{name}"

    def create(self) -> None:
        tables.create_database(self.spark, self.processed, f"{self.root}/processed")
        tables.create_database(self.spark, self.presentation, f"{self.root}/presentation")

    def reset(self) -> None:
        """Drop both layers with all their tables and recreate them empty."""
        tables.reset_database(self.spark, self.processed, f"{self.root}/processed")
        tables.reset_database(self.spark, self.presentation, f"{self.root}/presentation")

    # -- loading -------------------------------------------------------
    def ingest_feed(self, source, feed: str, data_source: str, file_date: str, now: _dt.datetime) -> None:
        """Load one drop of one feed: replace a dimension, upsert a fact."""
        spec = PROCESSING[feed]
        batch = prepare(source.read(feed, file_date), feed, data_source, file_date, now)
        name = self.table(feed)
        if spec.is_fact:
            # prepared facts are already hash-partitioned on race_id
            tables.upsert_table(batch, name, spec.keys, spec.partition_by, cluster=False)
        else:
            tables.save_table(batch, name, spec.partition_by)

    def ingest_drop(self, source, data_source: str, file_date: str, now: _dt.datetime, feeds: Sequence[str] = FEED_ORDER) -> DataFrame:
        """Load all eight feeds of one drop, or those named, in order; a failure stops the drop.

        Feeds already written stay written. Returns each table's row count.
        """
        for feed in feeds:
            try:
                self.ingest_feed(source, feed, data_source, file_date, now)
            except Exception as exc:
                raise RuntimeError(f"drop {file_date}: feed {feed} failed: {exc}") from exc
        return self.row_counts(feeds)

    def row_counts(self, names) -> DataFrame:
        return tables.count_rows(self.spark, [(n, self._qualified(n)) for n in names])

    def _qualified(self, name: str) -> str:
        return self.table(name) if name in PROCESSING else self.view(name)

    # -- drop log --------------------------------------------------------
    @property
    def drop_log(self) -> str:
        return self.table("_loaded_drops")

    def loaded_drops(self) -> list[str]:
        if not tables.table_exists(self.spark, self.drop_log):
            return []
        return sorted(r[0] for r in self.spark.table(self.drop_log).select("file_date").collect())

    def record_drop(self, file_date: str, now: _dt.datetime) -> None:
        row = self.spark.createDataFrame([(file_date, now)], "file_date string, loaded_at timestamp")
        if tables.table_exists(self.spark, self.drop_log):
            tables.append_rows(row, self.drop_log)
        else:
            tables.save_table(row, self.drop_log)

    def replay(self, source, data_source: str, drops, after_drop=None, now_fn=None, feeds: Sequence[str] = FEED_ORDER) -> DataFrame:
        """Load every drop not yet recorded, oldest first, recording each.

        A drop stopped part-way is not recorded, so a restart loads it again
        in full; upserts and overwrites make that repeat harmless.
        ``after_drop(file_date, now)`` runs after each drop, before it is
        recorded (used to refresh the presentation layer).
        """
        from dropwise.session import utc_now

        now_fn = now_fn or utc_now
        self.create()
        done = set(self.loaded_drops())
        for d in sorted(drops):
            if d in done:
                continue
            now = now_fn()
            self.ingest_drop(source, data_source, d, now, feeds)
            if after_drop is not None:
                after_drop(d, now)
            self.record_drop(d, now)
        return self.row_counts(feeds)
