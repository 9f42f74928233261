"""How races and seasons unfold: title fights, teammates, stints and finishing times.

Each report is a function of the processed tables and a job that reads them
from a folder of raw feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.plans.racing_ingest import rebuild_processed
from dropwise.plans.racing_reports import DRIVER_KEYS, race_results_rebuild
from dropwise.session import prepare as prepare_session
from dropwise.sources.feeds import StackedTables

ABSOLUTE_TIME = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})\z"
GAP_OF_SECONDS = r"^\+([0-9]+)\.([0-9]{3})\z"
GAP_OF_MINUTES = r"^\+([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def season_progress(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's points and wins after each race, and the gap to the season's highest total so far.

    A race's highest total is aggregated before it is carried through the
    season, so no window holds more than one driver's or one season's races.
    """
    per_race = race_results.groupBy("race_year", "race_id", *DRIVER_KEYS).agg(
        F.sum(F.col("points").cast("double")).alias("_points"), F.count_if(F.col("position") == 1).alias("_wins"),
    ).join(races.select("race_id", "round"), "race_id")
    in_order = [F.col("round").asc_nulls_last(), F.col("race_id")]
    so_far = Window.partitionBy("race_year", *DRIVER_KEYS).orderBy(*in_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = per_race.withColumn("points_so_far", F.sum("_points").over(so_far)).withColumn(
        "wins_so_far", F.sum("_wins").over(so_far))
    season = Window.partitionBy("race_year").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    highest = totals.groupBy("race_year", "round", "race_id").agg(F.max("points_so_far").alias("_top")).select(
        "race_id", F.max("_top").over(season).alias("_highest"))
    return totals.join(highest, "race_id").select(
        "race_year", "round", "race_id", *DRIVER_KEYS, "points_so_far", "wins_so_far",
        (F.col("_highest") - F.col("points_so_far")).alias("points_behind"))


def teammate_duels(results: DataFrame) -> DataFrame:
    """For every pair of drivers who shared a team in a race, how often each finished ahead.

    A driver with several results in a race counts with the latest drop's, then
    the lowest result id.
    """
    latest = F.struct(F.col("file_date"), -F.col("result_id"))
    entries = results.where("race_id is not null and driver_id is not null").groupBy("race_id", "driver_id").agg(
        F.max_by(F.struct("constructor_id", "position"), latest).alias("_e")).select("race_id", "driver_id", "_e.*")
    side = lambda driver, place: entries.select(
        "race_id", "constructor_id", F.col("driver_id").alias(driver), F.col("position").alias(place))
    met = side("driver_id", "_own").join(side("rival_id", "_other"), ["race_id", "constructor_id"]).where("driver_id < rival_id")
    return met.groupBy("driver_id", "rival_id").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("_own") < F.col("_other")).alias("driver_ahead"),
        F.count_if(F.col("_other") < F.col("_own")).alias("rival_ahead"))


def _parts_ms(pattern: str, *units: int) -> Column:
    """The milliseconds of a time text whose groups count ``units`` milliseconds each; NULL for other text."""
    parts = [F.regexp_extract("time", pattern, k + 1).try_cast("int").cast("long") * F.lit(u) for k, u in enumerate(units)]
    return F.when(F.col("time").rlike(pattern), sum(parts[1:], parts[0]))


def finishing_times(results: DataFrame) -> DataFrame:
    """Full finishing times from absolute times and gaps, compared with the milliseconds delivered.

    A gap counts from the race's least absolute time. Other texts give no row.
    """
    timed = results.where(
        F.col("time").rlike(ABSOLUTE_TIME) | F.col("time").rlike(GAP_OF_SECONDS) | F.col("time").rlike(GAP_OF_MINUTES)
    ).select(
        "result_id", "race_id", "driver_id", "time", "milliseconds",
        _parts_ms(ABSOLUTE_TIME, 3_600_000, 60_000, 1000, 1).alias("_absolute"),
        F.coalesce(_parts_ms(GAP_OF_SECONDS, 1000, 1), _parts_ms(GAP_OF_MINUTES, 60_000, 1000, 1)).alias("_gap"))
    base = timed.groupBy("race_id").agg(F.min("_absolute").alias("_base"))
    total = F.col("total_ms")
    return timed.join(base, "race_id", "left").withColumn(
        "total_ms", F.coalesce("_absolute", F.col("_base") + F.col("_gap"))
    ).select(
        "result_id", "race_id", "driver_id", "time", "total_ms",
        F.floor(total / 3_600_000).cast("int").alias("hours"),
        F.floor(total % 3_600_000 / 60_000).cast("int").alias("minutes"),
        (total % 60_000 / 1000).alias("seconds"),
        (total == F.col("milliseconds")).alias("matches"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length and pace of every stint; a stop on a lap ends the stint with that lap.

    Laps with a stop count for the length, not for the pace. Stops on laps that
    were not recorded still part stints.
    """
    known = "race_id is not null and driver_id is not null and lap is not null"
    keys = ["race_id", "driver_id", "lap"]
    laps = lap_times.where(known).select(*keys, "milliseconds", F.lit(1).alias("_driven"), F.lit(0).alias("_stopped"))
    stops = pit_stops.where(known).select(*keys, F.lit(None).cast("int").alias("milliseconds"), F.lit(0).alias("_driven"), F.lit(1).alias("_stopped"))
    per_lap = laps.unionByName(stops).groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("milliseconds", "_driven", "_stopped")])
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.coalesce(F.sum("_stopped").over(before), F.lit(0)) + 1).cast("int")
    pace = F.when(F.col("_stopped") == 0, F.col("milliseconds"))
    return per_lap.withColumn("stint", stint).where("_driven = 1").groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.avg(pace).alias("avg_lap_ms"), F.min(pace).alias("fastest_lap_ms"))


def _source(spark, folder) -> StackedTables:
    prepare_session(spark)
    return StackedTables(spark, folder)


def season_progress_job(spark, folder):
    source = _source(spark, folder)
    return season_progress(race_results_rebuild(source), rebuild_processed(source, "races"))


def teammate_duels_job(spark, folder):
    return teammate_duels(rebuild_processed(_source(spark, folder), "results"))


def finishing_times_job(spark, folder):
    return finishing_times(rebuild_processed(_source(spark, folder), "results"))


def stint_pace_job(spark, folder):
    source = _source(spark, folder)
    return stint_pace(rebuild_processed(source, "lap_times"), rebuild_processed(source, "pit_stops"))
