"""Planning desks and opening hours from queue tickets: final states, workload and expected demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.plans.queues import TICKET_COLUMNS, typed_tickets
from dropwise.sources import tables

HOUR = 3_600_000_000  # microseconds
WEEKS = 12  # how far back the demand forecast looks
FADE = 0.85  # weight of a week against the one after it


def ticket_final_states(tickets: DataFrame) -> DataFrame:
    """One row per ticket of overlapping exports: the whole row that shows its latest state.

    A row with a final status goes before one that is waiting or has none, then
    the latest processing, then the latest call. The other columns settle what
    is still equal, so the order of the exports does not matter.
    """
    settled = F.coalesce(F.col("status") != "WAITING", F.lit(False))
    first = (settled.alias("_settled"), F.col("time_processed").alias("_processed"), F.col("time_called").alias("_called"))
    rest = [c for c in TICKET_COLUMNS if c not in ("area_code", "id")]
    return tickets.groupBy("area_code", "id").agg(
        F.max(F.struct(*first, *rest)).alias("_row"), F.count(F.lit(1)).alias("export_rows")
    ).select(*[F.col(c) if c in ("area_code", "id") else F.col(f"_row.{c}") for c in TICKET_COLUMNS], "export_rows")


def desk_workload(final_tickets: DataFrame) -> DataFrame:
    """How many desks are busy on average, per area, weekday (1 is Monday) and hour of the day in UTC.

    A service counts in each clock hour it passes through. The average is over
    all dates of the weekday between the area's first and last service.
    """
    served = final_tickets.where("time_processed > time_called").select(
        "area_code", F.unix_micros("time_called").alias("_from"), F.unix_micros("time_processed").alias("_to"))
    hours = F.sequence(F.floor(F.col("_from") / HOUR), F.floor((F.col("_to") - 1) / HOUR))
    parts = served.select("area_code", "_from", "_to", F.explode(hours).alias("_hour"))
    busy = F.least(F.col("_to"), (F.col("_hour") + 1) * HOUR) - F.greatest(F.col("_from"), F.col("_hour") * HOUR)
    day = F.date_from_unix_date(F.floor(F.col("_hour") / 24).cast("int"))
    per_hour = parts.groupBy("area_code", (F.weekday(day) + 1).alias("weekday"), F.pmod("_hour", F.lit(24)).cast("int").alias("hour")).agg(
        F.sum(busy).alias("_busy"), F.min(day).alias("_first"), F.max(day).alias("_last"))
    span = per_hour.groupBy("area_code").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")).withColumnRenamed("area_code", "_area")
    offset = F.pmod(F.col("weekday") - 1 - F.weekday("_first"), F.lit(7))
    days = F.floor((F.date_diff("_last", "_first") - offset) / 7) + 1
    return per_hour.drop("_first", "_last").join(span, F.col("area_code").eqNullSafe(F.col("_area"))).select(
        "area_code", "weekday", "hour", days.alias("day_count"), (F.col("_busy") / (days * HOUR)).alias("busy_desks"))


def ticket_demand_forecast(final_tickets: DataFrame, days: int = 28) -> DataFrame:
    """How many tickets each area is expected to issue on each of the next days.

    The forecast is the mean of the area's counts on the same weekday over the
    last ``WEEKS`` weeks, or since its first ticket, with recent weeks weighing
    more. Days without tickets count as zero. No tickets give no rows.
    """
    per_day = tables.stage(
        final_tickets.where("time_generated is not null").groupBy("area_code", F.to_date("time_generated").alias("day")).agg(
            F.count(F.lit(1)).alias("n")), "tickets-per-day")
    last = F.lit(per_day.agg(F.max("day")).first()[0]).cast("date")
    ago = F.date_diff(last, F.col("day"))
    week = F.floor(ago / 7)
    weighted = F.when(week < WEEKS, F.col("n") * F.pow(F.lit(FADE), week))
    # one sum per weekday, by how many days before the last day it fell
    sums = F.array(*[F.coalesce(F.sum(F.when(ago % 7 == k, weighted)), F.lit(0.0)) for k in range(7)])
    weeks = F.least(F.max(week) + 1, F.lit(WEEKS))
    total_weight = (1 - F.pow(F.lit(FADE), weeks)) / (1 - FADE)
    areas = per_day.groupBy("area_code").agg(sums.alias("_sums"), total_weight.alias("_weight"))
    ahead = areas.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead"))
    return ahead.select(
        "area_code", F.date_add(last, F.col("_ahead")).alias("day"),
        (F.get("_sums", F.pmod(-F.col("_ahead"), F.lit(7))) / F.col("_weight")).alias("expected_tickets"))


def ticket_final_states_job(spark, folder):
    return ticket_final_states(typed_tickets(spark, folder))


def desk_workload_job(spark, folder):
    return desk_workload(ticket_final_states(typed_tickets(spark, folder)))


def ticket_demand_forecast_job(spark, folder):
    return ticket_demand_forecast(ticket_final_states(typed_tickets(spark, folder)))
