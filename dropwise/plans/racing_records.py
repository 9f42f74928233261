"""Race leaders, careers, the cost of pit stops, and what a driver adds to a car.

Each report is a function of the processed tables and a job that reads them
from a folder of raw feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.operators import rankings
from dropwise.plans.racing_ingest import rebuild_processed
from dropwise.plans.racing_reports import DRIVER_KEYS, race_results_rebuild
from dropwise.session import prepare as prepare_session
from dropwise.sources import tables
from dropwise.sources.feeds import StackedTables

DAMPING = 10.0  # weight of squared effects against squared errors
PRECISION = 1e-20  # of the squared residual, against the first one
MAX_STEPS = 500


def race_lead_spells(lap_times: DataFrame) -> DataFrame:
    """Every unbroken spell in the lead of a race, with its first and last lap.

    Laps that no driver or several drivers led are passed over: they neither
    count nor end a spell.
    """
    leaders = lap_times.where("position = 1").dropna(subset=["race_id", "driver_id", "lap"]).groupBy("race_id", "lap").agg(
        F.min("driver_id").alias("driver_id"), F.count(F.lit(1)).alias("_leaders")).where("_leaders = 1")
    in_order = Window.partitionBy("race_id").orderBy("lap")
    took_over = F.coalesce(F.lag("driver_id").over(in_order) != F.col("driver_id"), F.lit(True)).cast("int")
    return leaders.withColumn("_new", took_over).withColumn("spell", F.sum("_new").over(in_order).cast("int")).groupBy(
        "race_id", "spell", "driver_id").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps_led")
    ).select("race_id", "spell", "driver_id", "first_lap", "last_lap", "laps_led")


def driver_records(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's career: starts, wins, podiums, titles and the longest run of wins.

    The latest season is still running and gives no title. Races that a driver
    missed do not break a run of wins.
    """
    own = Window.partitionBy(*DRIVER_KEYS).orderBy("race_year", "round", "race_id", F.col("position").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    won = F.coalesce(F.col("position") == 1, F.lit(False))
    runs = race_results.join(races.select("race_id", "round"), "race_id").withColumn("_lost", F.count_if(~won).over(own)).groupBy(
        *DRIVER_KEYS, "_lost").agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"), F.count(F.lit(1)).alias("starts"),
        F.count_if(won).alias("wins"), F.count_if(F.col("position").between(1, 3)).alias("podiums"), F.count_if(F.col("grid") == 1).alias("front_starts"))
    careers = runs.groupBy(*DRIVER_KEYS).agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        *[F.sum(c).alias(c) for c in ("starts", "wins", "podiums", "front_starts")], F.max("wins").alias("longest_win_run"))
    running = race_results.agg(F.max("race_year").alias("_running"))
    champions = rankings.standings(race_results, DRIVER_KEYS).where("rank = 1").join(
        F.broadcast(running), F.col("race_year") < F.col("_running")).groupBy(*[F.col(k).alias(f"_{k}") for k in DRIVER_KEYS]).agg(
        F.count(F.lit(1)).alias("titles"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DRIVER_KEYS]
    return careers.join(champions, same, "left").select(
        *DRIVER_KEYS, "first_year", "last_year", "starts", "wins", "podiums", "front_starts",
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"), "longest_win_run")


def pit_stop_cost(pit_stops: DataFrame, lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Time lost by a pit stop at each circuit, against the driver's own normal laps.

    A stop slows its lap and the next one. A normal lap is the median of the
    driver's other laps in the race, without the first. Stops on neighbouring
    laps are not measured, nor are stops with a missing time.
    """
    keys = ["race_id", "driver_id", "lap"]
    none = F.lit(None).cast("int")
    per_lap = lap_times.dropna(subset=keys).select(*keys, "milliseconds", F.lit(0).alias("_stop")).unionByName(
        pit_stops.dropna(subset=keys).select(*keys, none.alias("milliseconds"), F.lit(1).alias("_stop"))
    ).groupBy(*keys).agg(F.max("milliseconds").alias("_ms"), F.max("_stop").alias("_stop"))

    def at(column: str, distance: int) -> Column:
        return F.max(column).over(Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(distance, distance))

    around = per_lap.select(*keys, "_ms", "_stop", at("_stop", -1).alias("_before"), at("_stop", 1).alias("_after"), at("_ms", 1).alias("_next_ms"))
    stopped = lambda c: F.coalesce(F.col(c) == 1, F.lit(False))
    alone = stopped("_stop") & ~stopped("_before") & ~stopped("_after")
    normal = ~stopped("_stop") & ~stopped("_before") & (F.col("lap") != 1)
    # both lists hold at most the laps of one driver in one race
    stops = around.groupBy("race_id", "driver_id").agg(
        F.median(F.when(normal, F.col("_ms"))).alias("_normal"),
        F.collect_list(F.when(alone, F.col("_ms").cast("long") + F.col("_next_ms"))).alias("_slowed"))
    costs = stops.select("race_id", "_normal", F.explode("_slowed").alias("_both")).select(
        "race_id", (F.col("_both") - 2 * F.col("_normal")).alias("_cost")).where("_cost is not null")
    names = circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return costs.join(races.select("race_id", "circuit_id").where("circuit_id is not null"), "race_id").groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("stop_count"), F.median("_cost").alias("median_cost_ms"), F.avg("_cost").alias("mean_cost_ms")
    ).join(names, "circuit_id", "left").select("circuit_id", "circuit_name", "stop_count", "median_cost_ms", "mean_cost_ms")


def driver_car_effects(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The score expected of each driver in an average car, and of each season's car with an average driver.

    A finish scores 11 minus its position down to 1, others 0. A score is
    modelled as the mean of all plus an effect of the driver and one of the car
    (a team in one season). Results of unknown races, drivers or teams are left
    out; a driver with several in a race counts with the latest drop's, then the
    lowest id. The effects minimise the squared errors plus ``DAMPING`` times
    the squared effects. They are found by conjugate gradients over a table of
    drivers and cars, linked by the number of shared results; each step is
    written, so a lost executor costs one step.
    """
    latest = F.struct(F.col("file_date"), -F.col("result_id"))
    entries = results.dropna(subset=["race_id", "driver_id"]).groupBy("race_id", "driver_id").agg(
        F.max_by(F.struct("constructor_id", "position"), latest).alias("_e")).select("race_id", "driver_id", "_e.*")
    score = F.when(F.col("position").between(1, 10), 11 - F.col("position")).otherwise(0)
    shared = tables.stage(
        entries.join(races.select("race_id", "race_year"), "race_id").join(drivers.select("driver_id"), "driver_id", "left_semi")
        .join(constructors.select("constructor_id"), "constructor_id", "left_semi").groupBy("driver_id", "constructor_id", "race_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("score"))
        .withColumn("driver", F.concat_ws(":", F.lit("driver"), "driver_id"))
        .withColumn("car", F.concat_ws(":", F.lit("car"), "constructor_id", "race_year")), "driver-cars")
    mean = shared.agg(F.sum("score") / F.sum("n")).first()[0] or 0.0
    no_id, no_year = F.lit(None).cast("long"), F.lit(None).cast("int")
    sides = shared.select(F.col("driver").alias("node"), F.lit("driver").alias("kind"), "driver_id", no_id.alias("constructor_id"), no_year.alias("race_year"), "n", "score").unionByName(
        shared.select(F.col("car").alias("node"), F.lit("car").alias("kind"), no_id.alias("driver_id"), "constructor_id", "race_year", "n", "score"))
    nodes = tables.stage(sides.groupBy("node", "kind", "driver_id", "constructor_id", "race_year").agg(
        F.sum("n").alias("result_count"), (F.sum("score") - F.sum("n") * mean).alias("excess")), "drivers-and-cars")
    links = tables.stage(shared.select("n", F.col("driver").alias("node"), F.col("car").alias("other")).unionByName(
        shared.select("n", F.col("car").alias("node"), F.col("driver").alias("other"))), "driver-car-links")

    weight = F.col("result_count") + DAMPING
    state = nodes.select("node", weight.alias("weight"), F.lit(0.0).alias("effect"), F.col("excess").alias("rest"), (F.col("excess") / weight).alias("way"))
    left = first = state.agg(F.sum(F.col("rest") * F.col("way"))).first()[0] or 0.0
    for _ in range(MAX_STEPS):
        if left <= PRECISION * first:
            break
        pulled = links.join(state.select(F.col("node").alias("other"), "way"), "other").groupBy("node").agg(F.sum(F.col("n") * F.col("way")).alias("_pull"))
        step = tables.stage(state.join(pulled, "node").withColumn("image", F.col("weight") * F.col("way") + F.col("_pull")).drop("_pull"), "effects")
        length = left / step.agg(F.sum(F.col("way") * F.col("image"))).first()[0]
        rest = F.col("rest") - length * F.col("image")
        now = step.agg(F.sum(rest * rest / F.col("weight"))).first()[0]
        state = step.select("node", "weight", (F.col("effect") + length * F.col("way")).alias("effect"), rest.alias("rest"),
                            (rest / F.col("weight") + now / left * F.col("way")).alias("way"))
        left = now
    return nodes.join(state.select("node", "effect"), "node").select(
        "kind", "driver_id", "constructor_id", "race_year", "result_count", (F.col("effect") + mean).alias("expected_points"))


def _source(spark, folder) -> StackedTables:
    prepare_session(spark)
    return StackedTables(spark, folder)


def race_lead_spells_job(spark, folder):
    return race_lead_spells(rebuild_processed(_source(spark, folder), "lap_times", columns=["position"]))


def driver_records_job(spark, folder):
    source = _source(spark, folder)
    return driver_records(race_results_rebuild(source), rebuild_processed(source, "races"))


def pit_stop_cost_job(spark, folder):
    source = _source(spark, folder)
    return pit_stop_cost(
        rebuild_processed(source, "pit_stops", columns=["lap"]), rebuild_processed(source, "lap_times", columns=["milliseconds"]),
        rebuild_processed(source, "races"), rebuild_processed(source, "circuits"))


def driver_car_effects_job(spark, folder):
    source = _source(spark, folder)
    return driver_car_effects(
        rebuild_processed(source, "results", columns=["constructor_id", "position"]),
        *[rebuild_processed(source, feed) for feed in ("races", "drivers", "constructors")])
