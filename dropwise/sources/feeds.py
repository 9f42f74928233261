"""Feed descriptions and readers for the racing drops.

A drop is one delivery of the eight racing feeds under ``<root>/<file_date>/``.
Each feed has a declared schema and a delivered format; readers never infer
types, so a bad value becomes NULL instead of changing a column's type.

Two layouts are supported:

* :class:`DropFolders` reads the delivered files of one drop folder
  (CSV with a header, JSON lines, multi-line JSON, folders of parts).
* :class:`StackedTables` reads one columnar table per feed in which every
  fact row carries the ``file_date`` of the drop that delivered it; the
  drop filter is pushed down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The three drop dates delivered so far, oldest first.
DROP_DATES = ("2021-03-21", "2021-03-28", "2021-04-18")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CIRCUITS = _schema(
    ("circuitId", LongType()), ("circuitRef", StringType()), ("name", StringType()),
    ("location", StringType()), ("country", StringType()), ("lat", DoubleType()),
    ("lng", DoubleType()), ("alt", IntegerType()), ("url", StringType()),
)
RACES = _schema(
    ("raceId", LongType()), ("year", IntegerType()), ("round", IntegerType()),
    ("circuitId", LongType()), ("name", StringType()), ("date", DateType()),
    ("time", StringType()), ("url", StringType()),
)
CONSTRUCTORS = _schema(
    ("constructorId", LongType()), ("constructorRef", StringType()), ("name", StringType()),
    ("nationality", StringType()), ("url", StringType()),
)
DRIVER_NAME = _schema(("forename", StringType()), ("surname", StringType()))
DRIVERS = _schema(
    ("driverId", LongType()), ("driverRef", StringType()), ("number", IntegerType()),
    ("code", StringType()), ("name", DRIVER_NAME), ("dob", DateType()),
    ("nationality", StringType()), ("url", StringType()),
)
RESULTS = _schema(
    ("resultId", LongType()), ("raceId", LongType()), ("driverId", LongType()),
    ("constructorId", LongType()), ("number", IntegerType()), ("grid", IntegerType()),
    ("position", IntegerType()), ("positionText", StringType()), ("positionOrder", IntegerType()),
    ("points", FloatType()), ("laps", IntegerType()), ("time", StringType()),
    ("milliseconds", IntegerType()), ("fastestLap", IntegerType()), ("rank", IntegerType()),
    ("fastestLapTime", StringType()), ("fastestLapSpeed", FloatType()), ("statusId", StringType()),
)
PIT_STOPS = _schema(
    ("raceId", LongType()), ("driverId", LongType()), ("stop", StringType()), ("lap", IntegerType()),
    ("time", StringType()), ("duration", StringType()), ("milliseconds", IntegerType()),
)
LAP_TIMES = _schema(
    ("raceId", LongType()), ("driverId", LongType()), ("lap", IntegerType()),
    ("position", IntegerType()), ("time", StringType()), ("milliseconds", IntegerType()),
)
QUALIFYING = _schema(
    ("qualifyId", LongType()), ("raceId", LongType()), ("driverId", LongType()),
    ("constructorId", LongType()), ("number", IntegerType()), ("position", IntegerType()),
    ("q1", StringType()), ("q2", StringType()), ("q3", StringType()),
)


@dataclass(frozen=True)
class Feed:
    """One raw feed: its declared schema and how a drop delivers it.

    ``fmt`` is ``csv`` (header, one file), ``csv_parts`` (folder of
    headerless parts), ``jsonl`` (one object per line), ``json_multiline``
    (one multi-line document, or a folder of them).
    """

    name: str
    schema: StructType
    fmt: str
    location: str
    is_fact: bool


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("circuits", CIRCUITS, "csv", "circuits.csv", False),
        Feed("races", RACES, "csv", "races.csv", False),
        Feed("constructors", CONSTRUCTORS, "jsonl", "constructors.json", False),
        Feed("drivers", DRIVERS, "jsonl", "drivers.json", False),
        Feed("results", RESULTS, "jsonl", "results.json", True),
        Feed("pit_stops", PIT_STOPS, "json_multiline", "pit_stops.json", True),
        Feed("lap_times", LAP_TIMES, "csv_parts", "lap_times", True),
        Feed("qualifying", QUALIFYING, "json_multiline", "qualifying", True),
    )
}
FEED_ORDER = tuple(FEEDS)


def read_delivered(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read one delivered feed file or folder with its declared schema."""
    reader = spark.read.schema(feed.schema)
    if feed.fmt == "csv":
        return reader.option("header", True).csv(path)
    if feed.fmt == "csv_parts":
        return reader.option("header", False).csv(path)
    if feed.fmt == "jsonl":
        return reader.json(path)
    if feed.fmt == "json_multiline":
        return reader.option("multiLine", True).json(path)
    raise ValueError(f"unknown feed format {feed.fmt!r}")


class DropFolders:
    """Drops delivered as folders ``<root>/<file_date>/`` of raw files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, feed_name: str, file_date: str) -> DataFrame:
        feed = FEEDS[feed_name]
        return read_delivered(self.spark, f"{self.root}/{file_date}/{feed.location}", feed)


class StackedTables:
    """One Parquet table per feed; fact rows carry their drop's ``file_date``.

    Dimension tables hold the current snapshot that every drop repeats, so a
    drop's dimension rows are the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, feed_name: str) -> str:
        return f"{self.root}/{feed_name}{self.suffix}"

    def read_all(self, feed_name: str) -> DataFrame:
        """Every raw row of a feed; facts keep their ``file_date`` column."""
        feed = FEEDS[feed_name]
        df = self.spark.read.parquet(self.path(feed_name))
        wanted = {**{f.name: f.dataType for f in feed.schema.fields},
                  **({"file_date": StringType()} if feed.is_fact else {})}
        found = {f.name: f.dataType for f in df.schema.fields}
        # one projection; columns already of the declared type are not cast
        return df.selectExpr(*[
            f"`{n}`" if found.get(n) == t else f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`"
            for n, t in wanted.items()
        ])

    def read(self, feed_name: str, file_date: str) -> DataFrame:
        df = self.read_all(feed_name)
        if FEEDS[feed_name].is_fact:
            df = df.filter(F.col("file_date") == F.lit(file_date)).drop("file_date")
        return df

    def drop_dates(self, only: str | None = None) -> list[str]:
        """Drop dates present in the fact tables, or in ``only`` one of them, oldest first.

        Only the distinct dates travel to the driver: one string per drop.
        """
        dates = None
        for name, feed in FEEDS.items():
            if feed.is_fact and only in (None, name):
                d = self.spark.read.parquet(self.path(name)).select("file_date").distinct()
                dates = d if dates is None else dates.union(d)
        rows = dates.distinct().filter(F.col("file_date").isNotNull()).collect()
        return sorted(r[0] for r in rows)
