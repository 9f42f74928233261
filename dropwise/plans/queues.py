"""Queue tickets and daily weather.

Store exports of queue tickets are read as text, typed explicitly, and
measured: waiting time from issue to call and service time at the desk. The
daily weather responses are JSON documents; their days become rows that are
attached to the tickets by the day each ticket was issued.

Rounding is half away from zero on exact decimal values (doubles are first
turned into the decimal their shortest text shows), so ``1.005`` rounds to
``1.01``. Aggregates are partial hash aggregates: the busiest area, which may
hold a large share of all tickets, is pre-aggregated on every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dropwise.functions.timefmt import (
    decimal_text_to_double,
    epoch_seconds,
    mean_to_places,
    micro_to_places,
    parse_date_time,
    to_micro,
    whole_text_to_int,
)
from dropwise.session import new_folder
from dropwise.session import prepare as prepare_session

TICKET_COLUMNS = (
    "id", "master_code", "area_code", "group_name", "group_number", "desk_number", "ticket_number",
    "ticket_uuid", "time_generated", "time_called", "time_processed", "dur_approach", "dur_service",
    "queue_length", "count_desks", "status", "resolution", "lang_code", "external_id", "mobile_tracked",
    "priority", "metadata",
)
TICKET_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in TICKET_COLUMNS])
TIME_COLUMNS = ("time_generated", "time_called", "time_processed")
DURATION_COLUMNS = ("dur_approach", "dur_service")
COUNT_COLUMNS = ("queue_length", "count_desks", "priority")
DESK_KEYS = ("area_code", "group_name", "desk_number")


# -- reading and typing ----------------------------------------------------------

def read_ticket_exports(spark: SparkSession, paths: Sequence[str], sep: str = ";", multi_line: bool = False) -> DataFrame:
    """Stack semicolon-separated exports with headers, every column as text.

    One multi-path read; repeated rows stay. Blanks are kept as exported. With
    ``multi_line`` a quoted text may hold line breaks; each file is then read by
    one task, so it is off by default.
    """
    return (
        spark.read.schema(TICKET_TEXT_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .csv(list(paths))
    )


def type_tickets(raw: DataFrame) -> DataFrame:
    """Typed tickets: empty text becomes NULL; times, durations and counts are cast.

    Text in an unexpected form becomes NULL instead of failing the job.
    """
    cols = []
    for c in TICKET_COLUMNS:
        text = F.nullif(F.col(c), F.lit(""))
        if c in TIME_COLUMNS:
            cols.append(parse_date_time(text).alias(c))
        elif c in DURATION_COLUMNS:
            cols.append(decimal_text_to_double(text).alias(c))
        elif c in COUNT_COLUMNS:
            cols.append(whole_text_to_int(text).alias(c))
        else:
            cols.append(text.alias(c))
    return raw.select(*cols)


def raw_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stacked ticket exports kept as one text table per folder."""
    prepare_session(spark)
    df = spark.read.parquet(f"{sf_dir.rstrip('/')}/tickets.parquet")
    return df.select(*[F.col(c).cast("string").alias(c) for c in TICKET_COLUMNS])


def typed_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return type_tickets(raw_tickets(spark, sf_dir))


def load_tickets_from_exports(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read the stacked exports as text, then type them."""
    prepare_session(spark)
    return type_tickets(read_ticket_exports(spark, paths, multi_line=multi_line))


ROWS_PER_TASK = 100_000


def dealt(tickets: DataFrame, *columns: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Tickets dealt by these columns into parts of about ``rows`` rows, however large the table."""
    return tickets.repartition(1 + tickets.count() // rows, *columns)


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One copy of each distinct row.

    Few rows repeat, so a task holds nearly all that it reads: rows are dealt
    to tasks of bounded size first.
    """
    return dealt(tickets, *tickets.columns).distinct()


def distinct_tickets_job(spark, sf_dir):
    return distinct_tickets(raw_tickets(spark, sf_dir))


# -- waiting and service times ------------------------------------------------------

def waiting_time(tickets: DataFrame) -> DataFrame:
    """Waiting seconds and minutes from issue to call; negative waits are kept."""
    secs = (epoch_seconds(F.col("time_called")) - epoch_seconds(F.col("time_generated"))).cast("long")
    return tickets.withColumn("waiting_seconds", secs).withColumn(
        "waiting_minutes", F.col("waiting_seconds") / F.lit(60.0))


def waiting_hundredths(waiting_seconds: Column) -> Column:
    """Waiting minutes rounded half up to two places, in hundredths (a long)."""
    return micro_to_places(waiting_seconds * F.lit(1000000), 2, 60)


def service_units(dur_service: Column, places: int) -> Column:
    """Service minutes rounded half up to ``places``, in units of ``10**-places`` (a long)."""
    minutes = F.round(dur_service.cast("decimal(24,12)") / F.lit(60).cast("decimal(2,0)"), places)
    return (minutes * F.lit(10 ** places)).cast("long")


def ticket_waiting_time_job(spark, sf_dir):
    w = waiting_time(typed_tickets(spark, sf_dir))
    return w.select("id", "area_code", "group_name", "desk_number", "waiting_seconds", "waiting_minutes")


def ticket_service_time_job(spark, sf_dir):
    t = typed_tickets(spark, sf_dir)
    return t.select(
        "id", "area_code", "group_name", "desk_number",
        (F.col("dur_service") / F.lit(60.0)).alias("service_minutes"),
        (service_units(F.col("dur_service"), 2) / F.lit(100.0)).alias("service_minutes_2"),
    )


def desk_service_totals(tickets: DataFrame) -> DataFrame:
    """Per desk: sum of service minutes each rounded to one place, and ticket count."""
    return tickets.groupBy(*DESK_KEYS).agg(
        (F.sum(service_units(F.col("dur_service"), 1)) / F.lit(10.0)).alias("total_service_minutes"),
        F.count("id").alias("ticket_count"),
    )


def desk_service_totals_job(spark, sf_dir):
    return desk_service_totals(typed_tickets(spark, sf_dir))


def desk_waiting_average_job(spark, sf_dir):
    w = waiting_time(typed_tickets(spark, sf_dir))
    return w.groupBy(*DESK_KEYS).agg(
        F.avg("waiting_minutes").alias("avg_waiting_minutes"), F.count("id").alias("ticket_count"))


def area_waiting_average_job(spark, sf_dir):
    w = waiting_time(typed_tickets(spark, sf_dir)).withColumn("_w2", waiting_hundredths(F.col("waiting_seconds")))
    return w.groupBy("area_code").agg(
        (F.sum("_w2").cast("double") / F.count("_w2") / F.lit(100.0)).alias("avg_waiting_minutes"),
        F.count("_w2").alias("ticket_count"))


def area_waiting_quantiles_job(spark, sf_dir, accuracy: int = 10000):
    """Approximate median and 90th percentile of waits per area (a mergeable sketch)."""
    w = waiting_time(typed_tickets(spark, sf_dir)).filter(F.col("waiting_minutes").isNotNull())
    q = F.percentile_approx("waiting_minutes", [0.5, 0.9], accuracy)
    return w.groupBy("area_code").agg(F.count(F.lit(1)).alias("wait_count"), q.alias("_q")).select(
        "area_code", "wait_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# -- weather -----------------------------------------------------------------------------

DAY_NUMBERS = (("feelslike", "feelslike"), ("pressure", "pressure"), ("temp", "temperature"), ("snow", "snow"),
               ("windspeed", "windspeed"), ("visibility", "visibility"))
NUMERIC_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def variant_number(v: Column, name: str) -> Column:
    """A JSON member as a double when it is a JSON number; NULL otherwise."""
    m = _member(v, name)
    kind = F.schema_of_variant(m)
    return F.when(kind.isin(*NUMERIC_VARIANTS) | kind.startswith("DECIMAL"), F.try_variant_get(m, "$", "double"))


def variant_text(v: Column, name: str) -> Column:
    """A JSON member as text when it is a JSON string; NULL otherwise."""
    m = _member(v, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def weather_daily(responses: DataFrame) -> DataFrame:
    """One row per day of every response, with location fields and six measures.

    The body is parsed once into a variant; members are typed by their JSON
    type, so a missing key, a JSON null or a non-number gives NULL, and an
    unparsable body gives no rows.
    """
    doc = F.try_parse_json(F.col("body"))
    days = F.try_variant_get(doc, "$.days", "array<variant>")
    parsed = responses.select("request_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                              doc.alias("_doc"), F.explode(days).alias("_day"))
    doc_v, day_v = F.col("_doc"), F.col("_day")
    return parsed.select(
        "request_id", "fetched_at",
        variant_number(doc_v, "latitude").alias("latitude"), variant_number(doc_v, "longitude").alias("longitude"),
        variant_text(doc_v, "resolvedAddress").alias("resolved_address"),
        variant_text(doc_v, "timezone").alias("timezone"), variant_number(doc_v, "tzoffset").alias("tzoffset"),
        variant_text(day_v, "datetime").alias("datetime"),
        *[variant_number(day_v, src).alias(out) for src, out in DAY_NUMBERS],
    )


def weather_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/weather_responses.parquet")


def weather_daily_job(spark, sf_dir):
    return weather_daily(weather_responses(spark, sf_dir))


def weather_day_conflicts_job(spark, sf_dir):
    days = weather_daily(weather_responses(spark, sf_dir))
    return (
        days.groupBy("datetime")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("request_id").alias("response_count"),
             F.count_distinct("temperature").alias("distinct_temperatures"),
             F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
        .filter(F.col("row_count") > 1)
    )


def one_row_per_day(days: DataFrame) -> DataFrame:
    """Keep, per day, the row of the latest fetch, then of the highest request id."""
    w = Window.partitionBy("datetime").orderBy(F.col("fetched_at").desc_nulls_last(),
                                               F.col("request_id").desc_nulls_last())
    return days.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def tickets_with_weather(tickets: DataFrame, days: DataFrame, zone: str = "UTC") -> DataFrame:
    """Attach the weather of the day each ticket was issued, shown in ``zone``.

    Weather is reduced to one row per day first; tickets
    without an issue time or without weather drop out.
    """
    daily = one_row_per_day(days)
    weather = daily.select("datetime", "temperature", "snow", "feelslike", "pressure", "windspeed", "visibility")
    day = F.date_format(F.from_utc_timestamp(F.col("time_generated"), zone), "yyyy-MM-dd")
    t = tickets.select("id", "area_code", "group_name", "desk_number", "time_generated", "time_called",
                       "dur_service", "status").withColumn("_day", day).filter(F.col("_day").isNotNull())
    return t.join(weather, t["_day"] == weather["datetime"]).drop("_day")


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, in parallel part files, blanks kept."""
    (df.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def tickets_with_weather_job(spark, sf_dir, zone: str = "UTC"):
    joined = tickets_with_weather(typed_tickets(spark, sf_dir), weather_daily(weather_responses(spark, sf_dir)), zone)
    export_csv(joined, new_folder(spark, "exports/tickets_with_weather"))
    return joined


def area_weather(joined: DataFrame, hundredths: Column, name: str) -> DataFrame:
    """Per area: the rounded mean of a measure given in hundredths, rounded means of
    snow and temperature, and the latest weather day."""
    mean = lambda c: F.round(F.avg(F.col(c).cast("decimal(20,12)")), 2).cast("double")
    return joined.groupBy("area_code").agg(
        mean_to_places(F.sum(hundredths), F.count(hundredths), 2).alias(name),
        mean("snow").alias("avg_snow"),
        mean("temperature").alias("avg_temperature"),
        # the joined day text is always yyyy-MM-dd, so the latest date orders like
        # the text; a date keeps the aggregate in the hash-based (not sort-based) path
        F.date_format(F.max(F.to_date("datetime")), "yyyy-MM-dd").alias("latest_weather_date"),
    )


def _joined(spark, sf_dir):
    return tickets_with_weather(typed_tickets(spark, sf_dir), weather_daily(weather_responses(spark, sf_dir)))


def area_waiting_weather_job(spark, sf_dir):
    j = waiting_time(_joined(spark, sf_dir))
    return area_weather(j, waiting_hundredths(F.col("waiting_seconds")), "avg_waiting_minutes")


def area_service_weather_job(spark, sf_dir):
    j = _joined(spark, sf_dir)
    return area_weather(j, service_units(F.col("dur_service"), 2), "avg_service_minutes")


# -- ticket metadata --------------------------------------------------------------

def parse_ticket_metadata(tickets: DataFrame) -> DataFrame:
    """Typed members of the JSON object in ``metadata``; other payloads give no row.

    The payload is parsed once into a variant, whose member types are
    checked, so a member of another JSON type gives NULL instead of a cast.
    """
    v = F.try_parse_json(F.col("metadata"))
    parsed = tickets.select("id", v.alias("_v")).filter(
        F.col("_v").isNotNull() & F.schema_of_variant(F.col("_v")).startswith("OBJECT"))

    def member(name: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(member(name))

    src = F.when(kind("src") == "STRING", F.try_variant_get(F.col("_v"), "$.src", "string"))
    is_int = kind("v").isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind("v").startswith("DECIMAL(") & kind(
        "v").endswith(",0)")
    ver = F.when(is_int, F.try_variant_get(F.col("_v"), "$.v", "int"))
    note = F.when(kind("note") == "STRING", F.char_length(F.try_variant_get(F.col("_v"), "$.note", "string")))
    return parsed.select("id", src.alias("src"), ver.alias("v"), note.cast("int").alias("note_chars"))


def parse_ticket_metadata_job(spark, sf_dir):
    return parse_ticket_metadata(raw_tickets(spark, sf_dir))
