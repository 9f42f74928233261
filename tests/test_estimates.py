"""Approximate and learned outputs checked against brute force and held-out data."""

import math

from pyspark.sql import functions as F

from dropwise.plans import queues


def test_wait_quantiles_lie_within_one_percent_of_the_exact_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["area_code"]: r for r in queues.area_waiting_quantiles_job(spark, folder).collect()}
    waits = queues.ticket_waiting_time_job(spark, folder).filter(F.col("waiting_minutes").isNotNull())
    per_area = {}
    for r in waits.select("area_code", "waiting_minutes").collect():
        per_area.setdefault(r[0], []).append(r[1])
    assert set(got) == set(per_area)
    for area, values in per_area.items():
        values.sort()
        n = len(values)
        assert got[area]["wait_count"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[area][name]]
            assert positions, f"{name} of {area} is not one of its waits"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_season_distinct_counts_are_close_when_large_and_exact_when_small(spark):
    from dropwise.plans.racing_analysis import season_distinct_counts

    # made-up seasons: one with 20,000 drivers over 30 teams, one with 50 drivers
    big = spark.range(60000).select(F.lit(2000).alias("race_year"), (F.col("id") % 20000).alias("driver_id"),
                                    (F.col("id") % 30).alias("constructor_id"))
    small = spark.range(500).select(F.lit(2001).alias("race_year"), (F.col("id") % 50).alias("driver_id"),
                                    F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 9).alias(
                                        "constructor_id"))
    got = {r["race_year"]: r for r in season_distinct_counts(big.unionByName(small)).collect()}
    assert got[2000]["results_exact"] == 60000 and abs(got[2000]["drivers"] - 20000) <= 0.05 * 20000
    assert got[2000]["teams"] == 30
    assert (got[2001]["drivers"], got[2001]["teams"], got[2001]["results_exact"]) == (50, 9, 500)


def test_tickets_are_dealt_to_tasks_of_bounded_size(spark):
    tickets = spark.range(1000).selectExpr("cast(id % 900 as string) as id", "'a' as area_code")
    assert queues.dealt(tickets, "id", rows=100).select(F.spark_partition_id()).distinct().count() > 5
    assert queues.distinct_tickets(tickets).count() == 900
