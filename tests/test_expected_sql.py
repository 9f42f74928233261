"""Spark jobs against expected-result SQL run by DuckDB over the same raw tables."""

import functools
import math

import duckdb
import pytest
from dropwise.plans import racing_reports as R
from dropwise.plans import racing_sql as S

TABLES = ("results", "races", "circuits", "drivers", "constructors", "lap_times", "pit_stops", "qualifying")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


QUEUE_NAMES = ["ticket_waiting_time", "ticket_service_time", "desk_service_totals", "desk_waiting_average",
               "area_waiting_average", "distinct_tickets", "parse_ticket_metadata", "weather_daily",
               "weather_day_conflicts", "tickets_with_weather", "area_waiting_weather", "area_service_weather"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUEUE_NAMES)
def test_queue_job_matches_expected_sql(spark, data_dir, folder, name):
    from dropwise.plans import queues, queues_sql

    con = duckdb.connect()
    for t in ("tickets", "weather_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    expected = _sorted(con.execute(getattr(queues_sql, name.upper() + "_SQL")).fetchall())
    got = _sorted(getattr(queues, name + "_job")(spark, f"{data_dir}/{folder}").collect())
    assert len(got) == len(expected)
    assert got == expected


STORED_NAMES = ["rescore_top_ten", "delete_outside_top_ten", "overwrite_race_partitions", "reload_race_partitions",
                "external_results_table", "results_history", "results_as_of_version", "results_as_of_timestamp",
                "results_history_summary", "results_restore", "results_history_expire"]


@pytest.mark.parametrize("name", STORED_NAMES + ["stream_ingest_results", "stream_area_waiting", "live_race_order"])
def test_stored_and_streaming_jobs_match_expected_sql(spark, small, name):
    from dropwise.plans import results_changes, results_sql
    from dropwise.streaming import jobs, streams_sql

    con = duckdb.connect()
    for t in ("results", "lap_times", "tickets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    if name in STORED_NAMES:
        job, sql = getattr(results_changes, name + "_job"), getattr(results_sql, name.upper() + "_SQL")
    elif name == "stream_ingest_results":
        job, sql = jobs.stream_ingest_results_job, results_sql.STREAM_INGEST_RESULTS_SQL
    else:
        job, sql = getattr(jobs, name + "_job"), getattr(streams_sql, name.upper() + "_SQL")
    expected = _sorted(con.execute(sql).fetchall())
    got = _sorted(job(spark, small).collect())
    assert len(got) == len(expected) > 0
    assert got == expected


def test_presentation_values_match_expected_sql(spark, data_dir, duck):
    folder = f"{data_dir}/odd"
    rr = R.race_results_job(spark, folder).drop("created_date")
    assert _sorted(rr.collect()) == _sorted(duck["odd"].execute(S.RACE_RESULTS_VALUES_SQL).fetchall())
    calc = R.calculated_race_results_job(spark, folder)
    assert calc.filter("updated_date IS NOT NULL").count() == 0
    got = _sorted(calc.drop("created_date", "updated_date").collect())
    assert got == _sorted(duck["odd"].execute(S.CALCULATED_VALUES_SQL).fetchall())
