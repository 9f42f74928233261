"""Reports on races, waiting and weather over small rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from dropwise.plans import racing_form, racing_reports


def test_finishing_times_from_absolute_times_and_gaps(spark):
    results = spark.createDataFrame(
        [(1, 7, 1, "1:34:50.616", 5690616), (2, 7, 2, "+5.478", 5696094), (3, 7, 3, "+1:05.000", 1), (4, 7, 4, "+1 Lap", None),
         (5, 8, 1, "+5.478", 5), (6, None, 1, "2:00:00.000", None), (7, None, 2, "+1.000", None), (8, 7, 5, None, None), (9, 7, 6, "+2.000\n", 1)],
        "result_id int, race_id int, driver_id int, time string, milliseconds int")
    got = rows(racing_form.finishing_times(results).drop("race_id", "driver_id", "time"))
    assert got == [
        (1, 5690616, 1, 34, 50.616, True), (2, 5696094, 1, 34, 56.094, True), (3, 5755616, 1, 35, 55.616, False),
        (5, None, None, None, None, None), (6, 7200000, 2, 0, 0.0, None), (7, None, None, None, None, None)]


def test_stints_end_with_the_lap_of_the_stop(spark):
    laps = spark.createDataFrame(
        [(1, 1, n, 1000 + n) for n in (1, 2, 3, 5, 6)] + [(1, 2, 1, None), (1, None, 1, 5)],
        "race_id int, driver_id int, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 1, 4), (1, 3, 1), (1, 1, None)], "race_id int, driver_id int, lap int")
    assert rows(racing_form.stint_pace(laps, stops)) == [
        (1, 1, 1, 1, 2, 2, 1001.0, 1001), (1, 1, 2, 3, 3, 1, 1003.0, 1003), (1, 1, 3, 5, 6, 2, 1005.5, 1005), (1, 2, 1, 1, 1, 1, None, None)]


def test_teammates_are_compared_on_their_latest_result(spark):
    results = spark.createDataFrame(
        [(1, 1, 10, 5, 1, "a"), (2, 1, 10, 5, 9, "b"), (3, 1, 11, 5, 2, "a"), (4, 2, 10, 5, None, "a"), (5, 2, 11, 5, 2, "a"),
         (6, 3, 10, None, 1, "a"), (7, 3, 11, None, 2, "a"), (8, 4, 10, 5, 1, "a"), (9, 4, 11, 6, 2, "a"), (10, 4, 10, 6, 3, "a")],
        "result_id int, race_id int, driver_id int, constructor_id int, position int, file_date string")
    assert rows(racing_form.teammate_duels(results)) == [(10, 11, 2, 0, 1)]


def test_season_progress_counts_missed_races_for_the_highest_total(spark):
    results = spark.createDataFrame(
        [(2020, 1, "A", 25.0, 1), (2020, 1, "B", 18.0, 2), (2020, 2, "B", 1.0, 10), (2020, 3, "A", None, None), (2020, 3, None, None, 1)],
        "race_year int, race_id int, driver_name string, points float, position int").withColumn("driver_nationality", F.lit("X"))
    races = spark.createDataFrame([(1, 1), (2, 3), (3, 2)], "race_id int, round int")
    got = rows(racing_form.season_progress(results, races).select("round", "driver_name", "points_so_far", "wins_so_far", "points_behind"))
    assert got == [(1, "A", 25.0, 1, 0.0), (1, "B", 18.0, 0, 7.0), (2, "A", 25.0, 1, 0.0), (2, None, None, 1, None), (3, "B", 19.0, 0, 6.0)]


def test_unnamed_drivers_keep_their_own_results(spark):
    results = spark.createDataFrame(
        [(1, 1, "x", 3), (1, 2, "x", 4), (1, 1, "y", 5)], "race_id int, unnamed_driver_id int, file_date string, position int"
    ).withColumn("driver_name", F.lit(None).cast("string"))
    assert rows(racing_reports.latest_race_results(results).select("position")) == [(4,), (5,)]
