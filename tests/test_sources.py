"""Reading drops in their delivered formats with declared schemas."""

import json
import os
import tempfile

from dropwise.plans.racing_ingest import prepare
from dropwise.sources.feeds import DropFolders
from dropwise.sources.raw_tables import register_raw_tables


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _drop_folder() -> str:
    # a made-up drop: two circuits, one race with a malformed start time,
    # nested driver names with a missing forename, and folders of parts
    root = tempfile.mkdtemp(prefix="drop-")
    d = f"{root}/2021-03-21"
    _write(f"{d}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                "1,riahal,Riahal Circuit ,Riahal,Kaldera,1.5,-8.25,,http://x\n"
                                "2,koaldem,Koaldem,Koaldem,Zorath,-25.5,61.0,120,http://y\n")
    _write(f"{d}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
                             "10,2021,1,1,Riahal GP,2021-03-28,14:10,http://r\n")
    _write(f"{d}/constructors.json", '{"constructorId": 5, "constructorRef": "velro", "name": " Velro", '
                                     '"nationality": "X", "url": "u"}\n')
    _write(f"{d}/drivers.json",
           json.dumps({"driverId": 7, "driverRef": "a", "number": None, "code": "\\N",
                       "name": {"forename": None, "surname": "Solo"}, "dob": "1980-01-02",
                       "nationality": "Y", "url": "u"}) + "\n")
    result = {"resultId": 1, "raceId": 10, "driverId": 7, "constructorId": 5, "number": 3, "grid": 0,
              "position": None, "positionText": "R", "positionOrder": 20, "points": 0.5, "laps": 3,
              "time": "\\N", "milliseconds": None, "fastestLap": None, "rank": None, "fastestLapTime": "\\N",
              "fastestLapSpeed": None, "statusId": "4"}
    _write(f"{d}/results.json", json.dumps(result) + "\n" + json.dumps({**result, "resultId": 2}) + "\n")
    _write(f"{d}/pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 7, "stop": "1", "lap": 2, "time": "14:20:00", "duration": "22.5",
         "milliseconds": 22500}], indent=2))
    _write(f"{d}/lap_times/part-1.csv", "10,7,1,3,1:32.462,92462\n10,7,2,3,1:31.000,91000\n")
    _write(f"{d}/lap_times/part-2.csv", "10,7,3,2,\\N,\n")
    _write(f"{d}/qualifying/q-1.json", json.dumps([
        {"qualifyId": 3, "raceId": 10, "driverId": 7, "constructorId": 5, "number": 3, "position": 1,
         "q1": "1:30.000", "q2": "\\N", "q3": ""}], indent=2))
    return root


def test_drop_folders_read_every_delivered_format(spark):
    root = _drop_folder()
    src = DropFolders(spark, root)
    circuits = src.read("circuits", "2021-03-21").collect()
    assert [c["name"] for c in circuits] == ["Riahal Circuit ", "Koaldem"] and circuits[0]["alt"] is None
    races = prepare(src.read("races", "2021-03-21"), "races", "", "2021-03-21", None).collect()
    assert races[0]["race_timestamp"] is None and len(races[0]) == 7
    drivers = prepare(src.read("drivers", "2021-03-21"), "drivers", "s", "2021-03-21", None).collect()
    assert drivers[0]["name"] is None and drivers[0]["code"] == "\\N"
    assert src.read("constructors", "2021-03-21").first()["name"] == " Velro"
    results = prepare(src.read("results", "2021-03-21"), "results", "s", "2021-03-21", None).collect()
    assert [r["result_id"] for r in results] == [1] and results[0]["points"] == 0.5
    assert src.read("pit_stops", "2021-03-21").count() == 1
    laps = src.read("lap_times", "2021-03-21").collect()
    assert len(laps) == 3 and sorted(r["milliseconds"] is None for r in laps) == [False, False, True]
    q = src.read("qualifying", "2021-03-21").first()
    assert (q["q1"], q["q2"], q["q3"]) == ("1:30.000", "\\N", "")


def test_raw_tables_are_external_and_count_delivered_rows(spark):
    root = _drop_folder()
    counts = dict(register_raw_tables(spark, "raw_test", f"{root}/2021-03-21").collect())
    assert counts == {"circuits": 2, "races": 1, "constructors": 1, "drivers": 1, "results": 2,
                      "pit_stops": 1, "lap_times": 3, "qualifying": 1}
    spark.sql("DROP TABLE raw_test.lap_times")
    assert os.path.exists(f"{root}/2021-03-21/lap_times/part-1.csv")
