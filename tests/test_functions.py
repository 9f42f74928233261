from pyspark.sql import functions as F

from dropwise.functions.timefmt import lap_time_ms, timestamp_from_date_and_time
from dropwise.plans.queues import service_units, type_tickets, TICKET_COLUMNS


def test_lap_time_text(spark):
    df = spark.createDataFrame([("1:32.462",), ("\\N",), ("",), ("1:75.000",), ("12:03.5",), (None,)], "t string")
    got = [r[0] for r in df.select(lap_time_ms(F.col("t"))).collect()]
    assert got == [92462, None, None, None, None, None]


def test_race_time_of_day_must_be_exact(spark):
    df = spark.createDataFrame(
        [("2021-03-28", "14:45:00"), ("2021-03-28", "14:10"), ("2021-03-28", "25:00:00"),
         ("2021-03-28", "TBC"), ("2021-03-28", "\\N"), (None, "10:00:00")], "d string, t string")
    got = df.select(timestamp_from_date_and_time(F.to_date("d"), F.col("t")).cast("string")).collect()
    assert [r[0] for r in got] == ["2021-03-28 14:45:00", None, None, None, None, None]


def test_ticket_typing_turns_bad_text_into_null(spark):
    # made-up ticket rows: one clean, one with fractional seconds and a half
    # second of service, one with text in the wrong form
    base = {c: "" for c in TICKET_COLUMNS}
    good = {**base, "id": "1", "time_generated": "2023-01-02 08:00:00", "time_called": "2023-01-02 08:01:30",
            "dur_service": "90.5", "queue_length": "3", "group_name": "Returns "}
    frac = {**base, "id": "2", "time_generated": "2023-01-02 08:00:00.123", "dur_service": "-5"}
    bad = {**base, "id": "3", "time_generated": "02.01.2023", "dur_service": "abc", "queue_length": "3.5"}
    df = spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS) for r in (good, frac, bad)],
                               ", ".join(f"{c} string" for c in TICKET_COLUMNS))
    t = {r["id"]: r for r in type_tickets(df).collect()}
    assert t["1"]["dur_service"] == 90.5 and t["1"]["queue_length"] == 3 and t["1"]["group_name"] == "Returns "
    assert t["1"]["ticket_uuid"] is None
    assert t["2"]["time_generated"].microsecond == 123000 and t["2"]["dur_service"] == -5.0
    assert t["3"]["time_generated"] is None and t["3"]["dur_service"] is None and t["3"]["queue_length"] is None


def test_rounding_is_half_up_on_exact_decimals(spark):
    df = spark.createDataFrame([(60.3,), (0.3,), (17.1,), (None,)], "d double")
    got = [r[0] for r in df.select(service_units(F.col("d"), 2) / 100.0).collect()]
    # 60.3 / 60 = 1.005 and 17.1 / 60 = 0.285 exactly: both round up
    assert got == [1.01, 0.01, 0.29, None]


def test_pit_stop_duration_text(spark):
    from dropwise.plans.racing_analysis import duration_ms

    df = spark.createDataFrame([("22.341",), ("1:02.5",), ("0:59.999",), ("1:75.0",), ("",), (None,), ("x",)],
                               "d string")
    got = [r[0] for r in df.select(duration_ms(F.col("d"))).collect()]
    assert got == [22341, 62500, 59999, None, None, None, None]
