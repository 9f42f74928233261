"""Standings, dominance and trend rankings for any entity and period.

Aggregates run as partial (map-side) and final hash aggregates. Ranks that
span a whole season are partitioned by the season; the one unpartitioned
rank, over all-time dominance, runs on one aggregated row per entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.operators.changes import semi_join_keys


def standings(race_results: DataFrame, keys: Sequence[str], year_col: str = "race_year") -> DataFrame:
    """Season standings per ``keys``: total points, wins and rank in the year.

    ``total_points`` is the double sum of points (NULL points ignored);
    ``wins`` counts rows with position 1. The rank orders the year's rows by
    points, then wins, both descending; ties share a rank and the next skips.
    """
    agg = race_results.groupBy(year_col, *keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy(year_col).orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return agg.withColumn("rank", F.rank().over(w))


def _measures(count_col: str = "total_races") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(count_col),
        F.sum("calculated_points").cast("long").alias("total_points"),
    ]


def dominance(
    calc: DataFrame,
    entity: str,
    periods: Sequence[tuple[str, int | None, int | None]],
    min_races: int,
    year_col: str = "race_year",
) -> DataFrame:
    """Count, sum and average of calculated points per entity and period.

    Rows are aggregated once per entity and year, then rolled up into each
    period whose inclusive year bounds hold the year (``None`` = open), so
    the detail rows are scanned and shuffled once for all periods.
    """
    yearly = calc.groupBy(entity, year_col).agg(*_measures())
    spec = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"))
        for name, lo, hi in periods
    ])
    year = F.col(year_col)
    matching = F.filter(
        spec,
        lambda p: (p["lo"].isNull() | (year >= p["lo"])) & (p["hi"].isNull() | (year <= p["hi"])),
    )
    rolled = (
        yearly.withColumn("_period", F.explode(matching))
        .withColumn("period", F.col("_period.name"))
        .groupBy("period", entity)
        .agg(F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points"))
        .filter(F.col("total_races") >= min_races)
    )
    return rolled.select(
        "period", entity, "total_races", "total_points",
        (F.col("total_points") / F.col("total_races")).alias("avg_points"),
    )


def trend(calc: DataFrame, entity: str, top: int, min_races: int, year_col: str = "race_year") -> DataFrame:
    """Year-by-year count, sum and average for the entities ranked ``top`` or better.

    The all-time rank orders entities with at least ``min_races`` rows by
    average, best first; ties share a rank, so more than ``top`` may be
    chosen. The yearly rows carry no minimum.
    """
    yearly = calc.groupBy(entity, year_col).agg(*_measures())
    overall = (
        yearly.groupBy(entity)
        .agg(F.sum("total_races").alias("n"), F.sum("total_points").alias("p"))
        .filter(F.col("n") >= min_races)
        .withColumn("avg", F.col("p") / F.col("n"))
    )
    chosen = overall.withColumn("_rank", F.rank().over(Window.orderBy(F.col("avg").desc()))).filter(
        F.col("_rank") <= top
    )
    picked = semi_join_keys(yearly, chosen, [entity])
    return picked.select(
        year_col, entity, "total_races", "total_points",
        (F.col("total_points") / F.col("total_races")).alias("avg_points"),
    )
