"""Analyses over the processed racing tables.

Each job reads the processed tables as the drop-by-drop load leaves them
(:func:`dropwise.plans.racing_ingest.rebuild_processed`) and returns one
report. Joins are equi-joins on ids; groups keyed by a single driver or team
are aggregated with partial (map-side) aggregation instead of windows, since
a few long-career drivers hold a large share of all results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.functions.timefmt import lap_time_ms
from dropwise.plans.racing_ingest import rebuild_processed
from dropwise.plans.racing_reports import race_results_rebuild
from dropwise.session import prepare as prepare_session
from dropwise.sources.feeds import StackedTables


def _source(spark: SparkSession, sf_dir: str) -> StackedTables:
    prepare_session(spark)
    return StackedTables(spark, sf_dir)


def _processed(spark: SparkSession, sf_dir: str, *names: str, columns: Sequence[str] | None = None) -> list[DataFrame]:
    """Processed tables; ``columns`` names those that are used of the facts, besides their keys."""
    src = _source(spark, sf_dir)
    return [rebuild_processed(src, n, columns=columns) for n in names]


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results lacking their race, driver or constructor; ``missing`` names the parts."""
    flagged = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .join(races.select("race_id", F.lit(True).alias("_race")), "race_id", "left")
        .join(drivers.select("driver_id", F.lit(True).alias("_driver")), "driver_id", "left")
        .join(constructors.select("constructor_id", F.lit(True).alias("_team")), "constructor_id", "left")
    )
    missing = F.concat_ws(
        ",",
        F.when(F.col("_race").isNull(), F.lit("race")),
        F.when(F.col("_driver").isNull(), F.lit("driver")),
        F.when(F.col("_team").isNull(), F.lit("constructor")),
    )
    return flagged.select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing")).filter(
        F.col("missing") != ""
    )


def orphan_results_job(spark, sf_dir):
    return orphan_results(*_processed(spark, sf_dir, "results", "races", "drivers", "constructors", columns=("driver_id", "constructor_id")))


def driver_result_counts_job(spark, sf_dir):
    drivers, results = _processed(spark, sf_dir, "drivers", "results", columns=("driver_id", "points"))
    per_driver = results.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    )
    return drivers.select("driver_id", "name", "nationality").join(per_driver, "driver_id", "left").select(
        "driver_id", "name", "nationality",
        F.coalesce("result_count", F.lit(0)).cast("long").alias("result_count"), "total_points",
    )


def races_with_winners_job(spark, sf_dir):
    races, results = _processed(spark, sf_dir, "races", "results", columns=("driver_id", "position", "points"))
    winners = results.filter(F.col("position") == 1).select(
        "race_id", F.col("driver_id").alias("winner_driver_id"), F.col("points").alias("winner_points"))
    # every race is kept: the winners are right-joined to the races
    return winners.join(races.select("race_id", "race_year", "name"), "race_id", "right").select(
        "race_id", "race_year", "name", "winner_driver_id", "winner_points")


def grid_vs_qualifying_job(spark, sf_dir):
    qualifying, results = _processed(spark, sf_dir, "qualifying", "results", columns=("driver_id", "grid", "position"))
    q = qualifying.select("race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = results.select("race_id", "driver_id", "grid", "position")
    both = q.join(r, ["race_id", "driver_id"], "full_outer")
    gained = F.when(
        F.col("grid").isNotNull() & F.col("position").isNotNull() & (F.col("grid") > 0),
        F.col("grid") - F.col("position"),
    )
    return both.select("race_id", "driver_id", "qualifying_position", "grid", "position",
                       gained.cast("int").alias("places_gained"))


def scoring_drivers_job(spark, sf_dir):
    drivers, results = _processed(spark, sf_dir, "drivers", "results", columns=("driver_id", "points"))
    scored = results.filter(F.col("points") > 0).select("driver_id")
    return drivers.join(scored, "driver_id", "left_semi").select("driver_id", "name", "nationality")


def driver_season_comparison(race_results: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Points and race counts of each driver in two seasons, side by side."""
    year = F.col("race_year")
    pts = F.col("points").cast("double")
    return (
        race_results.filter(year.isin(year_a, year_b))
        .groupBy("driver_name")
        .agg(
            F.sum(F.when(year == year_a, pts)).alias("points_a"),
            F.count_if(year == year_a).alias("races_a"),
            F.sum(F.when(year == year_b, pts)).alias("points_b"),
            F.count_if(year == year_b).alias("races_b"),
        )
    )


def driver_season_comparison_job(spark, sf_dir, year_a: int = 2019, year_b: int = 2020):
    return driver_season_comparison(race_results_rebuild(_source(spark, sf_dir)), year_a, year_b)


def race_entries_union_job(spark, sf_dir):
    qualifying, results, laps = _processed(spark, sf_dir, "qualifying", "results", "lap_times")
    flags = ("in_qualifying", "in_results", "in_laps")

    def entries(df: DataFrame, flag: str) -> DataFrame:
        return df.select("race_id", "driver_id").distinct().select(
            "race_id", "driver_id", *[F.lit(f == flag).alias(f) for f in flags])

    stacked = entries(qualifying, "in_qualifying").unionByName(entries(results, "in_results")).unionByName(
        entries(laps, "in_laps"))
    return stacked.groupBy("race_id", "driver_id").agg(*[F.max(f).alias(f) for f in flags])


def session_classifications_job(spark, sf_dir):
    results, qualifying = _processed(spark, sf_dir, "results", "qualifying")
    race = results.select(F.lit("race").alias("session"), "race_id", "driver_id", "constructor_id", "position",
                          "points", "laps")
    quali = qualifying.select(F.lit("qualifying").alias("session"), "race_id", "driver_id", "constructor_id",
                              "position", "q1")
    return race.unionByName(quali, allowMissingColumns=True).select(
        "session", "race_id", "driver_id", "constructor_id", "position", "points", "laps", "q1")


def lap_time_consistency_job(spark, sf_dir):
    raw = _source(spark, sf_dir).read_all("lap_times")
    parsed = raw.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "file_date", "time",
        "milliseconds", lap_time_ms(F.col("time")).alias("parsed_ms"))
    bad = F.col("parsed_ms").isNull() | F.col("milliseconds").isNull() | (
        F.col("parsed_ms") != F.col("milliseconds"))
    return parsed.filter(bad)


def podium_or_fastest_finishes_job(spark, sf_dir):
    (results,) = _processed(spark, sf_dir, "results", columns=("driver_id", "position", "rank", "points"))
    pos = F.col("position")
    cond = pos.between(1, 3) | ((F.col("rank") == 1) & (pos <= 10))
    return results.filter(cond).select("result_id", "race_id", "driver_id", "position", "rank", "points")


def driver_name_parts_job(spark, sf_dir):
    (drivers,) = _processed(spark, sf_dir, "drivers")
    parts = F.split(F.col("name"), " ", -1)
    has = F.col("name").isNotNull()
    return drivers.select(
        "driver_id", "name",
        F.when(has, F.size(parts)).alias("word_count"),
        F.when(has, F.get(parts, 0)).alias("first_word"),
        F.when(has, F.get(parts, 1)).alias("second_word"),
        F.when(has, F.element_at(parts, -1)).alias("last_word"),
    )


def race_calendar_job(spark, sf_dir):
    (races,) = _processed(spark, sf_dir, "races")
    day = F.to_date("race_timestamp")
    return races.select("race_id", "race_year", F.date_format(day, "dd-MM-yyyy").alias("race_day_text"),
                        F.date_sub(day, 2).alias("first_practice"))


def results_totals_job(spark, sf_dir):
    (results,) = _processed(spark, sf_dir, "results", columns=("driver_id", "points", "position"))
    pts = F.col("points").cast("double")
    return results.agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.sum(pts).alias("total_points"),
        F.max("points").alias("max_points"),
        F.sum(F.when(F.col("position") == 1, pts)).alias("winner_points"),
    )


def lap_position_changes_job(spark, sf_dir):
    (laps,) = _processed(spark, sf_dir, "lap_times")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    before = F.lag("position", 2).over(w)
    return laps.select("race_id", "driver_id", "lap", "position", before.alias("position_before")).withColumn(
        "places_gained", (F.col("position_before") - F.col("position")).cast("int"))


def pit_stop_intervals_job(spark, sf_dir):
    (stops,) = _processed(spark, sf_dir, "pit_stops")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap", "stop")
    return stops.select("race_id", "driver_id", "stop", "lap", F.lead("lap").over(w).alias("next_stop_lap")).withColumn(
        "laps_to_next", (F.col("next_stop_lap") - F.col("lap")).cast("int"))


def qualifying_percentiles_job(spark, sf_dir):
    (quali,) = _processed(spark, sf_dir, "qualifying")
    timed = quali.select("qualify_id", "race_id", "driver_id", lap_time_ms(F.col("q1")).alias("q1_ms")).filter(
        F.col("q1_ms").isNotNull())
    w = Window.partitionBy("race_id").orderBy("q1_ms")
    return timed.select("qualify_id", "race_id", "driver_id", "q1_ms",
                        F.percent_rank().over(w).alias("percent_rank"), F.cume_dist().over(w).alias("cume_dist"))


def fastest_lap_ranking_job(spark, sf_dir):
    (laps,) = _processed(spark, sf_dir, "lap_times")
    best = (
        laps.filter(F.col("milliseconds").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min(F.struct("milliseconds", F.col("lap").isNull().alias("_no_lap"), "lap")).alias("_best"))
        .select("race_id", "driver_id", F.col("_best.milliseconds").alias("best_lap_ms"),
                F.col("_best.lap").alias("best_lap"))
    )
    w = Window.partitionBy("race_id").orderBy("best_lap_ms")
    return best.withColumn("lap_rank", F.dense_rank().over(w))


def driver_lap_stats_job(spark, sf_dir):
    (laps,) = _processed(spark, sf_dir, "lap_times")
    w = Window.partitionBy("race_id", "driver_id")
    ms = F.col("milliseconds")
    return laps.select(
        "race_id", "driver_id", "lap", "milliseconds",
        F.avg(ms).over(w).alias("avg_ms"), F.sum(ms.cast("long")).over(w).alias("total_ms"),
        F.min(ms).over(w).alias("min_ms"), F.max(ms).over(w).alias("max_ms"),
    ).withColumn("delta_ms", (ms - F.col("min_ms")).cast("int"))


def driver_debuts_job(spark, sf_dir):
    """First race per driver by season, round and race id, with the number of starts.

    A minimum over a struct is a partial aggregate, so a driver with a very
    long career does not land in a single task as a window would.
    """
    results, races = _processed(spark, sf_dir, "results", "races", columns=("driver_id", "constructor_id"))
    joined = results.select("driver_id", "race_id", "constructor_id").join(
        races.select("race_id", "race_year", "round"), "race_id")
    first = joined.groupBy("driver_id").agg(
        F.min(F.struct("race_year", "round", "race_id", "constructor_id")).alias("_first"),
        F.count(F.lit(1)).alias("starts"),
    ).filter(F.col("driver_id").isNotNull())
    return first.select("driver_id", F.col("_first.race_id").alias("race_id"),
                        F.col("_first.race_year").alias("race_year"), F.col("_first.round").alias("round"),
                        F.col("_first.constructor_id").alias("constructor_id"), "starts")


def fastest_laps_per_race_job(spark, sf_dir, n: int = 3):
    (laps,) = _processed(spark, sf_dir, "lap_times")
    w = Window.partitionBy("race_id").orderBy("milliseconds", "driver_id", "lap")
    return (
        laps.filter(F.col("milliseconds").isNotNull())
        .select("race_id", "driver_id", "lap", "milliseconds", F.row_number().over(w).alias("lap_place"))
        .filter(F.col("lap_place") <= n)
        .select("race_id", "lap_place", "driver_id", "lap", "milliseconds")
    )


def lap_record_leaderboard_job(spark, sf_dir, n: int = 20):
    """The ``n`` fastest laps: a top-k per partition, merged on one task of ``n`` rows each."""
    (laps,) = _processed(spark, sf_dir, "lap_times")
    order = ["milliseconds", "race_id", "driver_id", "lap"]
    top = laps.filter(F.col("milliseconds").isNotNull()).select(*order).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"),
                      "race_id", "driver_id", "lap", "milliseconds")


def season_summary_job(spark, sf_dir):
    rr = race_results_rebuild(_source(spark, sf_dir))
    return rr.groupBy("race_year").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("driver_name").alias("drivers"),
        F.count_distinct("team").alias("teams"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    )


def describe_columns(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    One typed aggregate over the table, then one row per column.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def describe_lap_times_job(spark, sf_dir):
    (laps,) = _processed(spark, sf_dir, "lap_times")
    return describe_columns(laps, ["lap", "position", "milliseconds"])


def season_distinct_counts(rows: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Rows, and approximate distinct drivers and teams, per season (HyperLogLog++).

    ``rows`` holds ``race_year``, ``driver_id`` and ``constructor_id``.
    Seasons whose estimate is small are counted exactly in a second, small
    aggregate, so counts below ``exact_below`` are never approximations.
    """
    approx = rows.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("results_exact"),
        F.approx_count_distinct("driver_id", rsd).alias("_drivers"),
        F.approx_count_distinct("constructor_id", rsd).alias("_teams"),
    )
    out = approx
    for estimate, column in (("_drivers", "driver_id"), ("_teams", "constructor_id")):
        few = approx.filter(F.col(estimate) < int(exact_below * 1.5)).select("race_year")
        exact = rows.select("race_year", column).join(few, "race_year", "left_semi").groupBy("race_year").agg(
            F.count_distinct(column).alias(f"{estimate}_exact"))
        out = out.join(exact, "race_year", "left").withColumn(estimate, F.coalesce(f"{estimate}_exact", estimate))
    return out.select("race_year", "results_exact", F.col("_drivers").alias("drivers"), F.col("_teams").alias("teams"))


def approx_season_drivers_job(spark, sf_dir, rsd: float = 0.01, exact_below: int = 100):
    """Approximate distinct drivers and teams per season of races that have results."""
    results, races = _processed(spark, sf_dir, "results", "races", columns=("driver_id", "constructor_id"))
    rows = results.select("driver_id", "constructor_id", "race_id").join(
        races.select("race_id", "race_year"), "race_id")
    return season_distinct_counts(rows, rsd, exact_below)


def audit_duplicate_results_job(spark, sf_dir):
    src = _source(spark, sf_dir)
    raw = src.read_all("results")
    raw_dups = (
        raw.groupBy("file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit("raw").alias("scope"), "file_date", "race_id", "driver_id", "row_count")
    )
    processed = rebuild_processed(src, "results", columns=("driver_id",))
    proc_dups = (
        processed.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit("processed").alias("scope"), F.lit(None).cast("string").alias("file_date"),
                "race_id", "driver_id", "row_count")
    )
    return raw_dups.unionByName(proc_dups)


def audit_partition_counts_job(spark, sf_dir):
    (results,) = _processed(spark, sf_dir, "results", columns=())
    return results.groupBy("race_id", "file_date").agg(F.count(F.lit(1)).alias("row_count"))


def race_name_variants_job(spark, sf_dir):
    """Race names written in more than one way that agree once upper-cased.

    One row per upper-cased name with several spellings: the spellings in
    order and the number of races carrying any of them, so feeds can be
    corrected before names are compared.
    """
    (races,) = _processed(spark, sf_dir, "races")
    key = F.upper(F.col("name"))
    return (
        races.filter(F.col("name").isNotNull())
        .groupBy(key.alias("name_key"))
        .agg(F.sort_array(F.collect_set("name")).alias("spellings"), F.count(F.lit(1)).alias("race_count"))
        .filter(F.size("spellings") > 1)
    )


# A pit-stop duration written as seconds (22.341) or, past a minute, as M:SS.mmm.
SECONDS_TEXT = r"^[0-9]+(\.[0-9]+)?$"
MINUTES_TEXT = r"^[0-9]+:[0-5][0-9](\.[0-9]+)?$"


def duration_ms(text: Column) -> Column:
    """Milliseconds of a pit-stop duration text, NULL for any other form."""
    parts = F.split(text, ":")
    minutes = F.get(parts, 0).cast("long")
    seconds = F.get(parts, 1).cast("decimal(12,3)")
    plain = F.round(text.cast("decimal(12,3)") * 1000).cast("long")
    mixed = minutes * 60000 + F.round(seconds * 1000).cast("long")
    return F.when(text.rlike(SECONDS_TEXT), plain).when(text.rlike(MINUTES_TEXT), mixed)


def pit_stop_summary_job(spark, sf_dir):
    """Per race and driver: pit stops made, and total, fastest and slowest stop time.

    Durations are read from their text (seconds, or minutes and seconds past
    a minute); stops whose duration cannot be read count as stops but add no
    time.
    """
    (stops,) = _processed(spark, sf_dir, "pit_stops")
    ms = duration_ms(F.col("duration"))
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        (F.sum(ms) / F.lit(1000.0)).alias("total_seconds"),
        (F.min(ms) / F.lit(1000.0)).alias("fastest_seconds"),
        (F.max(ms) / F.lit(1000.0)).alias("slowest_seconds"),
    )
