"""Feed checks, racing records and ticket planning over small rows written by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from conftest import rows
from dropwise.plans import feed_checks, queues, racing_ingest, racing_records, ticket_planning
from dropwise.session import new_folder
from dropwise.sources.feeds import FEEDS, StackedTables


def processed(spark, feed, *entries):
    """Processed rows of a fact feed with the given values; all other columns are NULL."""
    raw = spark.createDataFrame([], FEEDS[feed].schema).withColumn("file_date", F.lit(""))
    schema = racing_ingest.prepare(raw, feed, "", F.col("file_date"), F.lit(None)).schema
    schema = StructType([StructField(f.name, f.dataType) for f in schema])
    return spark.createDataFrame([tuple(e.get(c) for c in schema.names) for e in entries], schema)


def test_corrections_leave_out_repeats_and_new_keys(spark):
    row = lambda drop, result, **more: {"file_date": drop, "result_id": result, "race_id": 7, "driver_id": 1, "points": 4.0, "position": 5, **more}
    drops = processed(
        spark, "results", row("a", 1), row("b", 1), row("c", 1, points=6.0, position=4), row("d", 1, points=6.0, position=None, time="x"),
        row("b", 2), row("a", 3, race_id=None), row("b", 3, race_id=None, points=1.0))
    assert rows(feed_checks.result_corrections(drops)) == [
        ("c", 1, 7, 1, 5, 4, 4.0, 6.0, ["position", "points"]), ("d", 1, 7, 1, 4, None, 6.0, 6.0, ["position", "time"])]


def test_laps_are_reconciled_with_results(spark):
    result = lambda n, driver, laps, total, race=1: {"file_date": "a", "result_id": n, "race_id": race, "driver_id": driver, "laps": laps, "milliseconds": total}
    results = processed(
        spark, "results", result(1, 1, 2, 30), result(2, 2, 2, 31), result(3, 3, 3, 30), result(4, 4, 1, 10), result(5, 5, 0, None),
        result(6, 6, None, None), result(7, 1, 5, 1, race=2), {**result(8, 1, 9, 9), "file_date": "0"}, result(9, 8, 0, 5))
    lap = lambda driver, n, ms, race=1: {"race_id": race, "driver_id": driver, "lap": n, "milliseconds": ms}
    laps = processed(
        spark, "lap_times", *[lap(d, n, 10 * n) for d in (1, 2, 3, 4) for n in (1, 2)], lap(7, 1, None), lap(1, None, 5), lap(1, 1, 5, race=3))
    assert rows(feed_checks.lap_feed_reconciliation(results, laps)) == [
        (1, 2, 2, 2, 0, 0, 1), (1, 3, 3, 2, 1, 0, None), (1, 4, 1, 2, 0, 1, None), (1, 6, None, 0, None, None, None),
        (1, 7, None, 1, None, None, None), (1, 8, 0, 0, 0, 0, 5)]


def test_quarantine_parts_all_rows_and_accepts_what_it_passed_on(spark, small):
    source = StackedTables(spark, small)
    folder = new_folder(spark, "raw-rows")
    for feed in ("races", "drivers", "pit_stops", "lap_times", "qualifying"):
        source.read_all(feed).write.parquet(f"{folder}/{feed}.parquet")
    good = source.read_all("results").join(source.read_all("drivers").select("driverId"), "driverId", "left_semi").select(*source.read_all("results").columns).limit(3)
    bad = lambda column, value: good.limit(1).withColumn(column, F.lit(value).cast("long"))
    good.unionByName(bad("raceId", None)).unionByName(bad("driverId", -5)).unionByName(bad("resultId", None)).write.parquet(f"{folder}/results.parquet")
    given = StackedTables(spark, folder)
    accepted, rejected = feed_checks.quarantine_facts(given, new_folder(spark, "parted"))
    found = rejected.where("feed = 'results'")
    assert sorted(r[0] for r in found.select("reasons").collect()) == [["missing key"], ["missing key", "unknown race"], ["unknown driver"]]
    assert found.where("positionText is null").count() == good.limit(1).where("positionText is null").count() * 3
    for feed in feed_checks.FACTS:
        left = accepted.read_all(feed)
        assert left.count() + rejected.where(F.col("feed") == feed).count() == given.read_all(feed).count()
        assert feed_checks.rejection_reasons(left, feed, given.read_all("races"), given.read_all("drivers")).where("size(reasons) > 0").isEmpty()


def test_lead_spells_pass_over_laps_without_one_leader(spark):
    lap = lambda n, driver, position=1, race=1: {"race_id": race, "lap": n, "driver_id": driver, "position": position}
    laps = processed(spark, "lap_times", lap(1, 5), lap(2, 5), lap(3, 5), lap(3, 6), lap(5, 5), lap(6, 6), lap(6, 5, 2), lap(7, 5), lap(1, 9, 2, race=2), lap(None, 6))
    assert rows(racing_records.race_lead_spells(laps)) == [(1, 1, 5, 1, 5, 3), (1, 2, 6, 6, 6, 1), (1, 3, 5, 7, 7, 1)]


def test_careers_count_titles_of_finished_seasons(spark):
    results = spark.createDataFrame(
        [(2019, 1, "A", "X", 1, 1, 25.0), (2019, 2, "A", "X", 2, 1, 18.0), (2019, 2, "B", None, 1, 2, 25.0), (2020, 3, "A", "X", 1, 3, 9.0),
         (2020, 4, "A", "X", 1, None, 9.0), (2020, 5, "B", None, None, 1, 18.0), (2021, 6, "A", "X", 1, 1, 25.0), (None, 7, None, None, 3, 4, 1.0)],
        "race_year int, race_id int, driver_name string, driver_nationality string, position int, grid int, points double")
    races = spark.createDataFrame([(n, n) for n in range(1, 8)], "race_id int, round int")
    assert rows(racing_records.driver_records(results, races)) == [
        ("A", "X", 2019, 2021, 5, 4, 5, 3, 2, 3), ("B", None, 2019, 2020, 2, 1, 1, 1, 0, 1), (None, None, None, None, 1, 0, 1, 0, 0, 0)]


def test_pit_stops_cost_both_slowed_laps(spark):
    times = {1: 999, 2: 100, 3: 102, 4: 120, 5: 130, 6: 104, 7: 150, 8: 150, 9: 150, 10: 125}
    laps = processed(spark, "lap_times", *[{"race_id": r, "driver_id": 1, "lap": n, "milliseconds": ms} for r in (1, 2) for n, ms in times.items()])
    stop = lambda race, lap: {"race_id": race, "driver_id": 1, "stop": "1", "lap": lap}
    stops = processed(spark, "pit_stops", stop(1, 4), stop(1, 4), stop(1, 7), stop(1, 8), stop(1, 10), stop(1, None), stop(2, 4))
    races = spark.createDataFrame([(1, 3), (2, None)], "race_id long, circuit_id long")
    circuits = spark.createDataFrame([(3, "Ring")], "circuit_id long, name string")
    assert rows(racing_records.pit_stop_cost(stops, laps, races, circuits)) == [(3, "Ring", 1, 120 + 130 - 2 * 102.0, 46.0)]


def test_driver_and_car_effects_equal_a_direct_solution(spark):
    pick = np.random.default_rng(3)
    entries = [(race, driver, int(pick.integers(1, 5)), int(pick.integers(1, 14))) for race in range(1, 13) for driver in range(1, 8)]
    results = processed(spark, "results", *[
        {"file_date": "a", "result_id": n, "race_id": r, "driver_id": d, "constructor_id": c, "position": p} for n, (r, d, c, p) in enumerate(entries)],
        {"file_date": "a", "result_id": 900, "race_id": 1, "driver_id": 99, "constructor_id": 1, "position": 1})
    ids = lambda name, last: spark.range(1, last).withColumnRenamed("id", name)
    races = ids("race_id", 13).withColumn("race_year", F.when(F.col("race_id") > 3, F.col("race_id") % 3).cast("int"))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in racing_records.driver_car_effects(results, races, ids("driver_id", 8), ids("constructor_id", 5)).collect()}

    names = [(("driver", d, None, None), ("car", None, c, r % 3 if r > 3 else None)) for r, d, c, _ in entries]
    columns = sorted({n for pair in names for n in pair}, key=str)
    model = np.array([[float(c in pair) for c in columns] for pair in names])
    scores = np.array([max(0, 11 - p) for *_, p in entries], float)
    effects = np.linalg.solve(model.T @ model + 10 * np.eye(len(columns)), model.T @ (scores - scores.mean()))
    assert set(got) == set(columns)
    for k, name in enumerate(columns):
        assert got[name] == (model[:, k].sum(), pytest.approx(scores.mean() + effects[k], abs=1e-8))


def tickets(spark, *entries):
    """Typed tickets with the given values; all other columns are NULL."""
    schema = queues.type_tickets(spark.createDataFrame([], queues.TICKET_TEXT_SCHEMA)).schema
    return spark.createDataFrame([tuple(e.get(c) for c in schema.names) for e in entries], schema)


def at(*parts):
    return dt.datetime(2023, 5, *parts)


def test_final_state_is_one_whole_row(spark):
    export = lambda status, called=None, done=None, **more: {"area_code": "a", "id": "1", "status": status, "time_called": called, "time_processed": done, **more}
    exports = [export("WAITING", at(1, 9), at(1, 12)), export("SERVED", at(1, 9), at(1, 10), desk_number="3"), export("SERVED", at(1, 11), None, group_name="x"),
               export(None, None, at(2, 1)), {"area_code": "a", "id": None, "status": "WAITING"}, {"area_code": "b", "id": "1", "status": None}]
    wanted = ["area_code", "id", "status", "time_processed", "desk_number", "group_name", "export_rows"]
    got = rows(ticket_planning.ticket_final_states(tickets(spark, *exports)).select(*wanted))
    assert got == [("a", "1", "SERVED", at(1, 10), "3", None, 4), ("a", None, "WAITING", None, None, None, 1), ("b", "1", None, None, None, None, 1)]
    again = ticket_planning.ticket_final_states(tickets(spark, *reversed(exports), *exports))
    assert rows(again.select(*wanted[:-1])) == [r[:-1] for r in got]


def test_services_are_split_at_full_hours_and_midnight(spark):
    served = lambda area, start, end: {"area_code": area, "time_called": start, "time_processed": end}
    # 2023-05-01 is a Monday
    given = tickets(spark, served("a", at(1, 23, 30), at(2, 1, 0)), served("a", at(1, 23, 45), at(1, 23, 45, 30)), served("a", at(15, 8), at(15, 8, 15)),
                    served("a", at(3, 8), at(3, 8)), served(None, at(7, 10), at(7, 10, 30)), served("a", None, at(3, 8)))
    got = rows(ticket_planning.desk_workload(given))
    assert got == [("a", 1, 8, 3, 900 / 10800), ("a", 1, 23, 3, 1830 / 10800), ("a", 2, 0, 2, 0.5), (None, 7, 10, 1, 0.5)]


def test_demand_forecast_beats_repeating_the_last_week(spark, data_dir):
    final = ticket_planning.ticket_final_states(queues.typed_tickets(spark, f"{data_dir}/sf0.01")).where("time_generated is not null").select(
        "area_code", "time_generated", F.to_date("time_generated").alias("day"))
    last = final.agg(F.max("day")).first()[0]
    known = last - dt.timedelta(days=28)
    counts = {(r[0], r[1]): r[2] for r in final.groupBy("area_code", "day").count().collect()}
    forecast = ticket_planning.ticket_demand_forecast(final.where(F.col("day") <= F.lit(known))).collect()
    assert {r["day"] for r in forecast} == {known + dt.timedelta(days=n) for n in range(1, 29)}
    week_before = lambda day: day - dt.timedelta(days=7 * -(-(day - known).days // 7))
    real = np.array([counts.get((r["area_code"], r["day"]), 0) for r in forecast])
    error = lambda guess: np.sqrt(np.mean((real - np.array(guess)) ** 2))
    assert error([r["expected_tickets"] for r in forecast]) < error([counts.get((r["area_code"], week_before(r["day"])), 0) for r in forecast])


def test_demand_of_a_steady_area_and_without_tickets(spark):
    daily = [{"area_code": "a", "time_generated": at(day, 9)} for day in range(1, 15) for _ in range(2 if day % 7 == 1 else 1)]
    old = {"area_code": None, "time_generated": dt.datetime(2020, 1, 1)}
    got = {(r[0], r[1].day): r[2] for r in ticket_planning.ticket_demand_forecast(tickets(spark, *daily, old), days=8).collect()}
    assert got == pytest.approx({**{("a", d): 2.0 if d in (15, 22) else 1.0 for d in range(15, 23)}, **{(None, d): 0.0 for d in range(15, 23)}})
    assert ticket_planning.ticket_demand_forecast(tickets(spark)).isEmpty()
