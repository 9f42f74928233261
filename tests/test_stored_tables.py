"""Stored dimensions, created tables and views on rows written by hand; names and places are made up."""

import datetime as dt

import pytest
from conftest import rows

from dropwise.plans import queues
from dropwise.sources import tables

RACE_RESULTS = [(1, 2020, "A One", "Red", 25.0, 1), (1, 2020, "B Two", "Blue", None, None), (2, 2021, "A One", "Red", 18.0, 2), (None, 2020, None, "Red", 1.0, 10)]
OF_2020 = [(None, None, "Red", 1.0, 10), (1, "A One", "Red", 25.0, 1), (1, "B Two", "Blue", None, None)]


@pytest.fixture(scope="module")
def race_results(spark):
    return spark.createDataFrame(RACE_RESULTS, "race_id long, race_year int, driver_name string, team string, points double, position int")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """One drop of the four dimension feeds."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    put = lambda feed, schema, *rows: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{feed}.parquet")
    put("circuits", "circuitId long, circuitRef string, name string, location string, country string, lat double, lng double, alt int, url string",
        (1, "ring", "Ring ", "Örtli", "CH", 47.0, 8.5, None, "u"))
    put("races", "raceId long, year int, round int, circuitId long, name string, date date, time string, url string",
        (1, 2021, 1, 1, "First", dt.date(2021, 3, 28), "15:00:00", "u"), (2, 1999, 2, 1, "Second", dt.date(1999, 4, 1), "\\N", "u"))
    put("constructors", "constructorId long, constructorRef string, name string, nationality string, url string", (7, "red", " Red", "Swiss", "u"))
    put("drivers", "driverId long, driverRef string, number int, code string, name struct<forename:string,surname:string>, dob date, nationality string, url string",
        (3, "one", 44, "ONE", ("Ann Lee", "One"), dt.date(1985, 1, 7), "Swiss", "u"), (4, "mono", None, "\\N", (None, "Mono"), None, "Swiss", "u"))
    return folder


def test_ticket_texts_may_hold_line_breaks(spark, tmp_path):
    row = dict.fromkeys(queues.TICKET_COLUMNS, "") | {"id": "1", "group_name": '"two\nlines"', "queue_length": "3"}
    path = tmp_path / "tickets.csv"
    path.write_text(";".join(queues.TICKET_COLUMNS) + "\n" + ";".join(row.values()) + "\n")
    found = queues.load_tickets_from_exports(spark, [str(path)], multi_line=True)
    assert rows(found.select("id", "group_name", "queue_length")) == [("1", "two\nlines", 3)]


def _stages(spark, group, run):
    """The names and numbers of tasks of the stages that a function runs."""
    spark.sparkContext.setJobGroup(group, group)
    run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    found = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup(group) for s in seen.getJobInfo(job).stageIds]
    return [(s.name, s.numTasks) for s in found if s]
