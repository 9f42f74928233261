"""Presentation tables and reports of the racing warehouse.

* ``race_results``: the five-table join, one wide row per driver and race.
* Season standings per driver, per driver and team, and per team.
* ``calculated_race_results``: top-ten finishes scored ``11 - position`` so
  that eras with different points systems compare.
* Dominance rankings over periods and their year-by-year trends.

The stored tables are refreshed drop by drop (:func:`refresh_presentation`);
the reports compute the same content in one plan from the raw drops.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.operators import changes, rankings
from dropwise.plans.racing_ingest import RacingWarehouse, prepare, rebuild_processed
from dropwise.session import prepare as prepare_session
from dropwise.session import utc_now
from dropwise.sources import tables
from dropwise.sources.feeds import StackedTables

DRIVER_KEYS = ("driver_name", "driver_nationality")
DRIVER_TEAM_KEYS = ("driver_name", "driver_nationality", "team")
TEAM_KEYS = ("team",)
# Drivers without a name are told apart by their id.
RACE_RESULTS_KEYS = ("race_id", "driver_name", "unnamed_driver_id")
CALCULATED_KEYS = ("driver_id", "race_id")
# The columns of results that race results show or join on.
RACE_RESULTS_SOURCE = ("race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points", "position")

# Periods of the dominance reports: (label, first year, last year), bounds inclusive.
DRIVER_PERIODS = (("all", None, None), ("2011-2020", 2011, 2020), ("2001-2010", 2001, 2010))
TEAM_PERIODS = (("all", None, None), ("2011-2020", 2011, 2020), ("2001-2011", 2001, 2011))


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, now) -> DataFrame:
    """Inner-join processed results to their race, circuit, driver and team.

    Orphan results drop out. Results come first and each dimension is
    projected to the columns used, so Spark can broadcast whichever sides
    its size statistics show to be small, and shuffle otherwise. The last
    column holds the id of a driver without a name, as a part of the key.
    """
    created = now if not isinstance(now, _dt.datetime) else F.lit(now)
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        results.join(race, "race_id")
        .join(circuit, "circuit_id")
        .join(driver, "driver_id")
        .join(team, "constructor_id")
    )
    return joined.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
        created.cast("timestamp").alias("created_date"),
        F.when(F.col("driver_name").isNull(), F.col("driver_id")).alias("unnamed_driver_id"),
    )


def latest_race_results(rows: DataFrame) -> DataFrame:
    """Per race and driver, the rows of the latest drop, as upserts drop by drop leave them."""
    latest = F.max("file_date").over(Window.partitionBy(*RACE_RESULTS_KEYS))
    return rows.withColumn("_latest", latest).filter(F.col("file_date") == F.col("_latest")).drop("_latest", "unnamed_driver_id")


def calculated_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                    now) -> DataFrame:
    """Top-ten finishes (position 1 to 10) scored ``11 - position``."""
    created = now if not isinstance(now, _dt.datetime) else F.lit(now)
    top = results.filter(F.col("position").between(1, 10))
    joined = (
        top.join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"),
        created.cast("timestamp").alias("created_date"),
        F.lit(None).cast("timestamp").alias("updated_date"),
    )


# -- one-plan rebuilds from the raw drops -------------------------------------

def dimensions(source: StackedTables) -> dict[str, DataFrame]:
    return {n: rebuild_processed(source, n) for n in ("races", "circuits", "drivers", "constructors")}


def race_results_rebuild(source: StackedTables, now=None) -> DataFrame:
    """``race_results`` after every drop's upsert on (race_id, driver_name).

    Each drop's batch joins that drop's prepared results; per key the rows
    of the latest batch holding it survive, as the drop-by-drop upsert
    leaves them.
    """
    d = dimensions(source)
    raw = source.read_all("results")
    batches = prepare(raw, "results", "", F.col("file_date"), F.lit(None).cast("timestamp"), columns=RACE_RESULTS_SOURCE)
    rows = race_results_rows(batches, d["races"], d["circuits"], d["drivers"], d["constructors"],
                             now if now is not None else F.current_timestamp())
    return latest_race_results(rows)


def calculated_rebuild(source: StackedTables, now=None) -> DataFrame:
    """Calculated results after every drop's merge: per driver and race, the top-ten finish of the latest drop."""
    d = dimensions(source)
    latest = Window.partitionBy(*CALCULATED_KEYS).orderBy(F.col("file_date").desc(), F.col("result_id").desc())
    results = rebuild_processed(source, "results", columns=("constructor_id", "position", "points")).filter(F.col("position").between(1, 10))
    results = results.withColumn("_place", F.row_number().over(latest)).filter("_place = 1").drop("_place")
    return calculated_rows(results, d["drivers"], d["constructors"], d["races"],
                           now if now is not None else F.current_timestamp())


# -- stored presentation layer, refreshed drop by drop ---------------------------

def refresh_presentation(wh: RacingWarehouse, file_date: str, now: _dt.datetime, races: DataFrame | None = None) -> None:
    """After a drop is loaded: upsert its race results, then recompute touched seasons.

    Standings are recomputed in full for every season that the drop's race
    results touch, found with a semi join (no list on the driver), and
    upserted; calculated results merge the drop's top-ten finishes. Where the
    drop's ``races`` are given as a column ``race_id``, only the results of
    these are looked through for the drop's rows.
    """
    spark = wh.spark
    p = {n: spark.table(wh.table(n)) for n in ("results", "races", "circuits", "drivers", "constructors")}
    among = p["results"] if races is None else tables.touched_partitions(p["results"], races, ["race_id"])
    batch_results = among.filter(F.col("file_date") == F.lit(file_date))

    rr = tables.stage(race_results_rows(batch_results, p["races"], p["circuits"], p["drivers"], p["constructors"], now), "race_results")
    tables.upsert_table(rr, wh.view("race_results"), RACE_RESULTS_KEYS, ("race_id",))

    stored_rr = spark.table(wh.view("race_results"))
    touched = changes.semi_join_keys(stored_rr, rr, ["race_year"])
    for name, keys in (("driver_standings", DRIVER_KEYS), ("constructor_standings", TEAM_KEYS)):
        fresh = rankings.standings(touched, keys)
        tables.upsert_table(fresh, wh.view(name), ("race_year", *keys), ("race_year",))

    calc = calculated_rows(batch_results, p["drivers"], p["constructors"], p["races"], now)
    merge_calculated(spark, wh.view("calculated_race_results"), calc, now)


def merge_calculated(spark: SparkSession, name: str, batch: DataFrame, now: _dt.datetime) -> None:
    """Merge a batch of calculated results on (driver_id, race_id).

    A match changes only position, points, calculated points and the update
    stamp; a new key is inserted with the creation stamp. Nothing is
    deleted. Only the seasons the batch touches are rewritten (a race never
    changes season).
    """
    if not tables.table_exists(spark, name):
        tables.save_table(batch, name, ("race_year",))
        return
    target, batch = spark.table(name), tables.stage(batch, "calculated_batch")
    touched = tables.touched_partitions(target, batch, ["race_year"])
    stamp = F.lit(now).cast("timestamp")
    merged = changes.merge_columns(
        touched.select(*batch.columns), batch, CALCULATED_KEYS,
        update={"position": "s.position", "points": "s.points",
                "calculated_points": "s.calculated_points", "updated_date": stamp},
        insert={**{c: f"s.{c}" for c in batch.columns if c not in ("created_date", "updated_date")},
                "created_date": stamp, "updated_date": F.lit(None)},
    )
    tables.overwrite_partitions(tables.stage(merged, "calculated"), name, ["race_year"])


# -- query functions over a folder of raw tables ----------------------------------

def _source(spark: SparkSession, sf_dir: str) -> StackedTables:
    prepare_session(spark)
    return StackedTables(spark, sf_dir)


def race_results_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return race_results_rebuild(_source(spark, sf_dir), F.lit(utc_now()))


def driver_standings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    rr = race_results_rebuild(_source(spark, sf_dir))
    return rankings.standings(rr, DRIVER_KEYS).select(
        "race_year", *DRIVER_KEYS, "total_points", "wins", "rank")


def driver_team_standings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    rr = race_results_rebuild(_source(spark, sf_dir))
    agg = rr.groupBy("race_year", *DRIVER_TEAM_KEYS).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return agg.withColumn("rank", F.rank().over(w))


def constructor_standings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    rr = race_results_rebuild(_source(spark, sf_dir))
    return rankings.standings(rr, TEAM_KEYS).select("race_year", "team", "total_points", "wins", "rank")


def calculated_race_results_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return calculated_rebuild(_source(spark, sf_dir), F.lit(utc_now()))


def dominant_drivers_job(spark: SparkSession, sf_dir: str, min_races: int = 50) -> DataFrame:
    calc = calculated_rebuild(_source(spark, sf_dir))
    return rankings.dominance(calc, "driver_name", DRIVER_PERIODS, min_races)


def dominant_teams_job(spark: SparkSession, sf_dir: str, min_races: int = 100) -> DataFrame:
    calc = calculated_rebuild(_source(spark, sf_dir))
    return rankings.dominance(calc, "team_name", TEAM_PERIODS, min_races)


def dominant_driver_trend_job(spark: SparkSession, sf_dir: str, top: int = 10, min_races: int = 50) -> DataFrame:
    calc = calculated_rebuild(_source(spark, sf_dir))
    return rankings.trend(calc, "driver_name", top, min_races)


def dominant_team_trend_job(spark: SparkSession, sf_dir: str, top: int = 5, min_races: int = 100) -> DataFrame:
    calc = calculated_rebuild(_source(spark, sf_dir))
    return rankings.trend(calc, "team_name", top, min_races)
