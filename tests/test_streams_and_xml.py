import os

from pyspark.sql import functions as F
from dropwise.plans.racing_ingest import rebuild_processed
from dropwise.session import new_folder
from dropwise.sources import tables
from dropwise.sources.feeds import StackedTables
from dropwise.streaming.jobs import RESULTS_STREAM_COLUMNS, results_ingest_stream
from conftest import rows


def test_results_stream_applies_drops_in_date_order_whatever_the_arrival(spark, small):
    raw = spark.read.parquet(f"{small}/results.parquet")
    landing = new_folder(spark, "landing")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    # the newest drop arrives first, the oldest last
    for i, d in enumerate(reversed(dates)):
        raw.filter(F.col("file_date") == d).coalesce(1).write.parquet(f"{landing}/part{i}")
    database = "stream_test_" + landing.rsplit("-", 1)[-1]
    tables.create_database(spark, database, f"{landing}_tables")
    glob = f"{landing}/part*/*.parquet"
    out = results_ingest_stream(spark, glob, database, f"{landing}_checkpoint", "t")
    expected = rebuild_processed(StackedTables(spark, small), "results", "t")
    assert rows(out.select(*RESULTS_STREAM_COLUMNS)) == rows(expected.select(*RESULTS_STREAM_COLUMNS))
    # a restart with nothing new changes nothing
    again = results_ingest_stream(spark, glob, database, f"{landing}_checkpoint", "t")
    assert rows(again.select(*RESULTS_STREAM_COLUMNS)) == rows(expected.select(*RESULTS_STREAM_COLUMNS))


def _table(landing):
    return "stream_" + landing.rsplit("-", 1)[-1]


# a made-up forecast document: one field lacks its link, one line is short,
# one value is NaN, and one time has no quantity beside it
ODD_XML = """<?xml version="1.0"?>
<a:Root xmlns:a="urn:a" xmlns:s="urn:s" xmlns:x="urn:x">
<s:DataRecord>
<s:field name="Temperature" x:href="http://m/p?id=T&amp;l=en"/>
<s:field name="Gust"/>
<s:field name="WindSpeedMS" x:href="http://m/p?id=W"/>
</s:DataRecord>
<s:DataRecord><s:field name="Ignored" x:href="i"/></s:DataRecord>
<a:doubleOrNilReasonTupleList>
 1.5 2.0 3.0

 NaN 4.0
 2.5 x 7.25
</a:doubleOrNilReasonTupleList>
<s:M><s:time>2023-12-08T06:00:00Z</s:time><s:quantity>8.10</s:quantity></s:M>
<s:M><s:time>2023-12-08T07:00:00Z</s:time></s:M>
<s:M><s:time>2023-12-08T08:00:00Z</s:time><s:quantity>NaN</s:quantity></s:M>
</a:Root>"""


def test_no_python_udf_in_report_plans(spark, small):
    from dropwise.plans import queues, racing_reports

    for df in (racing_reports.driver_standings_job(spark, small), queues.desk_service_totals_job(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert os.environ.get("TEST_DATA_DIR")


def test_area_waiting_stream_resumes_without_counting_twice(spark, small):
    from dropwise.plans.queues import TICKET_COLUMNS, type_tickets, waiting_time
    from dropwise.streaming.jobs import area_waiting_stream

    raw = spark.read.parquet(f"{small}/tickets.parquet").select(*TICKET_COLUMNS)
    landing = new_folder(spark, "landing")
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    raw.filter(half == 0).write.parquet(f"{landing}/part0")
    first = area_waiting_stream(spark, f"{landing}/part*/*.parquet", _table(landing), f"{landing}_ck")
    assert first.count() > 0
    raw.filter((half == 1) | half.isNull()).write.parquet(f"{landing}/part1")
    again = area_waiting_stream(spark, f"{landing}/part*/*.parquet", _table(landing), f"{landing}_ck")
    w = waiting_time(type_tickets(raw)).filter(F.col("time_generated").isNotNull())
    expected = w.groupBy("area_code", F.to_date("time_generated").alias("day")).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.count("waiting_minutes").alias("called_count"),
        F.avg("waiting_minutes").alias("avg_waiting_minutes"))
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 9) if r[4] is not None else None) for r in again.collect()}
    want = {(r[0], r[1]): (r[2], r[3], round(r[4], 9) if r[4] is not None else None) for r in expected.collect()}
    assert got == want


def test_live_race_order_over_two_arrivals(spark):
    from dropwise.streaming.jobs import live_race_order_stream

    schema = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"
    landing = new_folder(spark, "landing")
    spark.createDataFrame([(1, 7, 1, 5, "1:30.000", 90000, "2021-03-21"), (1, 7, 2, 4, "1:29.000", 89000, "2021-03-21"),
                           (1, 8, 1, 1, "1:28.000", 88000, "2021-03-21")], schema).write.parquet(f"{landing}/part0")
    first = live_race_order_stream(spark, f"{landing}/part*/*.parquet", _table(landing), f"{landing}_ck")
    assert sorted(tuple(r) for r in first.collect()) == [(1, 7, 2, 4, 2), (1, 8, 1, 1, 1)]
    # a later drop repeats lap 2 with a corrected position and adds lap 3 for driver 8
    spark.createDataFrame([(1, 7, 2, 3, "1:29.000", 89000, "2021-03-28"), (1, 7, 1, 5, "1:30.000", 90000, "2021-03-21"),
                           (1, 8, 3, 2, "1:31.000", 91000, "2021-03-28")], schema).write.parquet(f"{landing}/part1")
    again = live_race_order_stream(spark, f"{landing}/part*/*.parquet", _table(landing), f"{landing}_ck")
    assert sorted(tuple(r) for r in again.collect()) == [(1, 7, 2, 3, 2), (1, 8, 3, 2, 2)]


def test_drop_filters_and_column_pruning_reach_the_scan(spark, small):
    from dropwise.plans import queues

    src = StackedTables(spark, small)
    plan = src.read("lap_times", "2021-03-28")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(file_date,2021-03-28)" in plan
    weather = queues.area_waiting_weather_job(spark, small)
    scan = weather._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<area_code:string,time_generated:string,time_called:string>" in scan


def test_report_plans_hold_no_cartesian_product(spark, small):
    from dropwise.plans import racing_analysis, racing_reports

    jobs = [racing_analysis.grid_vs_qualifying_job,
            racing_analysis.race_entries_union_job, racing_reports.dominant_driver_trend_job,
            racing_reports.race_results_job]
    for job in jobs:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_live_race_order_stores_races_in_blocks(spark):
    from dropwise.streaming.jobs import live_race_order_stream

    schema = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"
    landing = new_folder(spark, "landing")
    spark.createDataFrame([(k, 7, 1, 5, "1:30.000", 90000, "2021-03-21") for k in range(40)], schema).write.parquet(f"{landing}/part0")
    table = _table(landing)
    assert live_race_order_stream(spark, f"{landing}/part*/*.parquet", table, f"{landing}_ck").count() == 40
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1
