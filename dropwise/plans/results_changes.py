"""Row changes and row history on the processed results table.

Updates, deletes, partition replacement and partition reloads are applied
to a stored results table partitioned by ``race_id``; each rewrites only
the partitions it touches. The row history records the table after every
drop as versions that can be read back by number or by time, summarised,
restored and expired.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import changes, rankings
from dropwise.operators.history import RowHistory
from dropwise.plans.racing_ingest import PROCESSING, RacingWarehouse, prepare, rebuild_processed
from dropwise.plans.racing_jobs import DATA_SOURCE, load_feed, new_warehouse
from dropwise.plans.racing_reports import DRIVER_KEYS, dimensions, latest_race_results, race_results_rebuild, race_results_rows
from dropwise.session import as_utc, new_folder, utc_now
from dropwise.session import prepare as prepare_session
from dropwise.sources import tables
from dropwise.sources.feeds import StackedTables

SHORT_COLUMNS = ("result_id", "race_id", "driver_id", "position", "points", "file_date")
RESULT_KEYS = PROCESSING["results"].keys


def _stored_results(spark: SparkSession, sf_dir: str, label: str):
    """A fresh warehouse holding the processed results after every drop."""
    prepare_session(spark)
    source = StackedTables(spark, sf_dir)
    wh = new_warehouse(spark, label)
    load_feed(wh, source, "results", DATA_SOURCE, source.drop_dates())
    return source, wh, wh.table("results")


def update_table(spark: SparkSession, name: str, cond, assignments) -> None:
    """``UPDATE name SET ... WHERE cond`` on a table partitioned by ``race_id``."""
    hits = spark.table(name).filter(F.coalesce(cond, F.lit(False)))
    tables.rewrite_partitions(spark, name, "race_id", hits,
                              lambda df: changes.update_where(df, cond, assignments))


def delete_from_table(spark: SparkSession, name: str, cond) -> None:
    """``DELETE FROM name WHERE cond``; partitions left empty are dropped."""
    hits = spark.table(name).filter(F.coalesce(cond, F.lit(False)))
    tables.rewrite_partitions(spark, name, "race_id", hits, lambda df: changes.delete_where(df, cond))


def rescore_top_ten_job(spark, sf_dir):
    _, _, name = _stored_results(spark, sf_dir, "rescore")
    top_ten = F.col("position") <= 10
    update_table(spark, name, top_ten, {"points": (F.lit(11) - F.col("position")).cast("float")})
    update_table(spark, name, top_ten, {"points": (F.lit(21) - F.col("position")).cast("float")})
    return spark.table(name).select(*SHORT_COLUMNS)


def delete_outside_top_ten_job(spark, sf_dir):
    _, _, name = _stored_results(spark, sf_dir, "delete")
    delete_from_table(spark, name, F.col("position") > 10)
    delete_from_table(spark, name, F.col("points") == 0)
    return spark.table(name).select(*SHORT_COLUMNS)


def overwrite_race_partitions_job(spark, sf_dir):
    """Each drop replaces only the race partitions it carries."""
    prepare_session(spark)
    source = StackedTables(spark, sf_dir)
    wh = new_warehouse(spark, "overwrite")
    name = wh.table("results")
    for d in source.drop_dates():
        batch = prepare(source.read("results", d), "results", DATA_SOURCE, d, utc_now())
        tables.overwrite_partitions(tables.partition_columns_last(batch, ["race_id"]), name, ["race_id"])
    return spark.table(name).select(*SHORT_COLUMNS)


def reload_race_partitions_job(spark, sf_dir, races_of: str = "2021-03-28", reload_from: str = "2021-04-18"):
    """Drop the partitions of the races in one drop, then append them from another."""
    source, _, name = _stored_results(spark, sf_dir, "reload")
    races = source.read("results", races_of).select(F.col("raceId").alias("race_id")).filter(
        F.col("race_id").isNotNull())
    race_ids = sorted(tables.partition_values(races, "race_id"))
    tables.drop_partitions(spark, name, "race_id", race_ids)
    batch = prepare(source.read("results", reload_from), "results", DATA_SOURCE, reload_from, utc_now())
    tables.append_rows(batch.filter(F.col("race_id").isin(race_ids)), name)
    return spark.table(name).select(*SHORT_COLUMNS)


# -- catalog objects over results ----------------------------------------------------

SEASON_COLUMNS = ("race_id", "driver_name", "team", "points", "position")


def publish_views(race_results: DataFrame, wh: RacingWarehouse) -> list[str]:
    """Store race results and publish them through a session, a global and a stored view of the warehouse.

    Returns the names of the views, which differ from those of other warehouses.
    """
    spark, stored = race_results.sparkSession, wh.view("race_results")
    tables.save_table(race_results, stored, ["race_id"])
    local, everywhere, kept = f"{wh.presentation}_v", f"{wh.presentation}_gv", wh.view("pv_race_results")
    spark.table(stored).createOrReplaceTempView(local)
    spark.table(stored).createOrReplaceGlobalTempView(everywhere)
    spark.sql(f"CREATE OR REPLACE VIEW {tables.quote(kept)} AS SELECT * FROM {tables.quote(stored)}")
    return [local, f"global_temp.{everywhere}", kept]


def season_from(spark: SparkSession, view: str, season: int) -> DataFrame:
    """One season's results, read through a view."""
    return spark.sql(f"SELECT {', '.join(SEASON_COLUMNS)} FROM {tables.quote(view)} WHERE race_year = :season", args={"season": season})


def season_results_views_job(spark, sf_dir, season: int = 2020):
    """Publish race results through three views; query one season."""
    prepare_session(spark)
    views = publish_views(race_results_rebuild(StackedTables(spark, sf_dir)), new_warehouse(spark, "views"))
    return season_from(spark, views[0], season)


def external_results_table_job(spark, sf_dir):
    """Store results at a path as an external table, drop it, register it again."""
    prepare_session(spark)
    source = StackedTables(spark, sf_dir)
    results = rebuild_processed(source, "results", DATA_SOURCE)
    path = new_folder(spark, "external/results")
    name = "ext_results_" + path.rsplit("-", 1)[-1]
    tables.save_external_table(results, name, path, ["race_id"])
    schema = spark.table(name).schema
    spark.sql(f"DROP TABLE {tables.quote(name)}")
    reg = tables.register_external_table(spark, name, path, schema, ["race_id"])
    return reg.select("result_id", "race_id", "driver_id", "points", "file_date")


def copy_season_twice(race_results: DataFrame, name: str, season: int) -> DataFrame:
    """A new table made from one season of race results, with the same rows appended by position."""
    one = race_results.filter(F.col("race_year") == season).select(*SEASON_COLUMNS)
    tables.create_table_as(race_results.sparkSession, name, one)
    one.write.insertInto(name)
    return race_results.sparkSession.table(name)


def results_2020_copy_job(spark, sf_dir, season: int = 2020):
    """A table created from one season of race results, then appended again."""
    prepare_session(spark)
    name = new_warehouse(spark, "copy").view("results_copy")
    return copy_season_twice(race_results_rebuild(StackedTables(spark, sf_dir)), name, season)


# -- row history -----------------------------------------------------------------------

def _midnight(day: str) -> _dt.datetime:
    return as_utc(_dt.datetime.strptime(day, "%Y-%m-%d"))


def results_history(spark: SparkSession, sf_dir: str) -> RowHistory:
    """The history of processed results: one version per drop, oldest first.

    Its tables are partitioned by blocks of races, since a race has few results
    and a folder for each would cost more than its rows.
    """
    prepare_session(spark)
    source = StackedTables(spark, sf_dir)
    hist = RowHistory(spark, new_warehouse(spark, "history").table("results"), RESULT_KEYS, "race_block")
    for i, d in enumerate(source.drop_dates()):
        batch = prepare(source.read("results", d), "results", DATA_SOURCE, d, utc_now()).drop("ingestion_date")
        batch = batch.withColumn("race_block", tables.block_of("race_id"))
        (hist.upsert if i else hist.bootstrap)(batch, _midnight(d))
    return hist


HISTORY_COLUMNS = (*SHORT_COLUMNS, "valid_from", "valid_to")


def results_history_job(spark, sf_dir):
    return results_history(spark, sf_dir).history().select(*HISTORY_COLUMNS)


def results_as_of_version_job(spark, sf_dir, version: int = 1):
    return results_history(spark, sf_dir).as_of_version(version).select(*SHORT_COLUMNS)


def standings_as_of_version_job(spark, sf_dir, version: int = 1):
    """Drivers' season standings as the results recorded at ``version`` gave them."""
    results = results_history(spark, sf_dir).as_of_version(version)
    d = dimensions(StackedTables(spark, sf_dir))
    rows = race_results_rows(results, d["races"], d["circuits"], d["drivers"], d["constructors"], F.lit(None))
    return rankings.standings(latest_race_results(rows), DRIVER_KEYS)


def results_as_of_timestamp_job(spark, sf_dir, ts: _dt.datetime = _dt.datetime(2021, 4, 1)):
    return results_history(spark, sf_dir).as_of_timestamp(ts).select(*SHORT_COLUMNS)


def results_history_summary_job(spark, sf_dir):
    return results_history(spark, sf_dir).summary()


def results_restore_job(spark, sf_dir):
    """Delete disqualified results as version 3, then restore version 2 as version 4."""
    hist = results_history(spark, sf_dir)
    last = hist.last_version()
    current = hist.as_of_version(last)
    kept = changes.delete_where(current, F.col("position_text") == "D")
    hist.record(kept, _dt.datetime(2021, 4, 19), "DELETE")
    v = hist.restore(last, _dt.datetime(2021, 4, 20))
    return hist.as_of_version(v).select(*SHORT_COLUMNS)


def results_history_expire_job(spark, sf_dir, now: _dt.datetime = _dt.datetime(2021, 4, 20),
                               retention_hours: float = 168):
    hist = results_history(spark, sf_dir)
    return hist.expire(now, retention_hours).select(*HISTORY_COLUMNS)
