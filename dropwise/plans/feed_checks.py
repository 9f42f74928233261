"""Checks around a load of the racing feeds: unusable rows, corrected results, feeds that disagree."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.plans.racing_ingest import LINEAGE, PROCESSING, prepare, rebuild_processed
from dropwise.session import new_folder
from dropwise.session import prepare as prepare_session
from dropwise.sources.feeds import StackedTables

FACTS = ("results", "pit_stops", "lap_times", "qualifying")


# -- rows that no report could use ------------------------------------------------

def rejection_reasons(rows: DataFrame, feed: str, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Raw rows of a fact feed with ``reasons``: why no report could use them, empty for good rows."""
    raw_name = dict(PROCESSING[feed].columns)
    no_key = reduce(or_, [F.col(raw_name[k]).isNull() for k in PROCESSING[feed].keys])
    known = lambda ids, c: ids.select(F.col(c).alias(f"_{c}")).where(F.col(f"_{c}").isNotNull()).distinct()
    joined = rows.join(known(races, "raceId"), F.col("raceId") == F.col("_raceId"), "left").join(
        known(drivers, "driverId"), F.col("driverId") == F.col("_driverId"), "left")
    reasons = F.array_compact(F.array(
        F.when(no_key, "missing key"), F.when(F.col("_raceId").isNull(), "unknown race"), F.when(F.col("_driverId").isNull(), "unknown driver")))
    return joined.select(*rows.columns, reasons.alias("reasons"))


def quarantine_facts(source: StackedTables, folder: str) -> tuple[StackedTables, DataFrame]:
    """Part the fact rows of all drops before a load.

    Accepted rows are written unchanged under ``folder``/accepted, one table per
    feed, and returned as a source to load from. Rejected rows are written whole,
    with their reasons, to one table under ``folder``/quarantine, which has the
    columns of all feeds and is partitioned by feed.
    """
    races, drivers = source.read_all("races"), source.read_all("drivers")
    accepted = StackedTables(source.spark, f"{folder}/accepted")
    rejected = []
    for feed in FACTS:
        judged = rejection_reasons(source.read_all(feed), feed, races, drivers)
        judged.where("size(reasons) = 0").drop("reasons").write.parquet(accepted.path(feed))
        rejected.append(judged.where("size(reasons) > 0").withColumn("feed", F.lit(feed)))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejected)
    whole.write.partitionBy("feed").parquet(f"{folder}/quarantine")
    return accepted, source.spark.read.schema(whole.schema).parquet(f"{folder}/quarantine")


def quarantine_fact_rows_job(spark, folder):
    prepare_session(spark)
    _, rejected = quarantine_facts(StackedTables(spark, folder), new_folder(spark, "fact-rows"))
    return rejected.select("feed", "file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "reasons")


# -- results that a later drop corrected ---------------------------------------------

def result_corrections(drops: DataFrame) -> DataFrame:
    """What each drop changed in results that were known before it.

    ``drops`` holds processed results with one row per key and drop. Rows sent
    again unchanged, new keys and keys with a NULL give no row.
    """
    keys = PROCESSING["results"].keys
    compared = [c for c in drops.columns if c not in (*keys, *LINEAGE)]
    before = F.lag(F.struct(*compared)).over(Window.partitionBy(*keys).orderBy("file_date"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in compared]))
    return drops.dropna(subset=list(keys)).withColumn("_before", before).where("_before is not null").select(
        F.col("file_date").alias("corrected_in"), *keys, "driver_id",
        F.col("_before.position").alias("position_before"), F.col("position").alias("position_after"),
        F.col("_before.points").alias("points_before"), F.col("points").alias("points_after"),
        changed.alias("changed_columns")).where("size(changed_columns) > 0")


def result_corrections_job(spark, folder):
    prepare_session(spark)
    raw = StackedTables(spark, folder).read_all("results")
    return result_corrections(prepare(raw, "results", "", F.col("file_date"), F.lit(None)))


# -- results against laps ----------------------------------------------------------------

def lap_feed_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Drivers whose laps or total time differ between the results and the lap feed.

    Only races found in both feeds are compared. A driver with several results
    in a race counts with the latest drop's, then the lowest result id. Times
    are compared only where the laps agree and every time is known.
    """
    pair = ["race_id", "driver_id"]
    latest = F.struct(F.col("file_date"), -F.col("result_id"))
    entries = results.dropna(subset=pair).groupBy(*pair).agg(
        F.max_by(F.struct(F.col("laps").alias("result_laps"), F.col("milliseconds").alias("_total")), latest).alias("_e")
    ).select(*pair, "_e.*")
    laps = lap_times.dropna(subset=[*pair, "lap"]).select(*pair, "lap", F.col("milliseconds").alias("_ms"))
    both = entries.select("race_id").distinct().join(laps.select("race_id").distinct(), "race_id")
    in_range = F.col("lap").between(1, F.col("result_laps"))
    per_driver = entries.join(laps, pair, "full_outer").join(both, "race_id", "left_semi").groupBy(*pair).agg(
        F.max("result_laps").alias("result_laps"), F.max("_total").alias("_total"), F.count("lap").alias("recorded_laps"),
        F.count_if(in_range).alias("_expected"), F.count("_ms").alias("_timed"), F.coalesce(F.sum("_ms"), F.lit(0)).alias("_sum"))
    known = lambda value: F.when(F.col("result_laps").isNotNull(), value)
    comparable = (F.col("missing_laps") == 0) & (F.col("extra_laps") == 0) & (F.col("_timed") == F.col("recorded_laps"))
    differs = lambda c: F.coalesce(F.col(c) != 0, F.lit(False))
    return per_driver.select(
        "*", known(F.greatest(F.col("result_laps"), F.lit(0)) - F.col("_expected")).alias("missing_laps"),
        known(F.col("recorded_laps") - F.col("_expected")).alias("extra_laps"),
    ).select(
        *pair, "result_laps", "recorded_laps", "missing_laps", "extra_laps",
        F.when(comparable, F.col("_total") - F.col("_sum")).alias("time_difference_ms"),
    ).where(reduce(or_, [F.col("result_laps").isNull(), *map(differs, ("missing_laps", "extra_laps", "time_difference_ms"))]))


def lap_feed_reconciliation_job(spark, folder):
    prepare_session(spark)
    source = StackedTables(spark, folder)
    return lap_feed_reconciliation(
        rebuild_processed(source, "results", columns=["laps", "milliseconds"]), rebuild_processed(source, "lap_times", columns=["milliseconds"]))
