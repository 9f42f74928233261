"""Expected-result SQL for racing reports, written for an engine other than Spark.

Each constant is a self-contained query over the raw feed tables (named
``results``, ``races``, ``circuits``, ``drivers``, ``constructors``,
``lap_times``) that states what the matching job returns. Tests run them
with DuckDB and compare the rows with the Spark jobs.
"""

# Results as the drop-by-drop load leaves them: per drop one row per race and
# driver (lowest result id) and one row per (result id, race) (the smallest by
# the remaining columns), then per (result id, race) the latest drop's row.
PROCESSED_RESULTS_CTES = """
per_driver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
               position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
               laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
               rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
    FROM results) WHERE rn = 1
),
prepared AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, resultId, raceId
      ORDER BY driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
               position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
               laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
               rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
    FROM per_driver) WHERE rn = 1
),
processed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
    FROM prepared) WHERE rn = 1
)"""

# Race results after every drop's upsert on (race, driver name).
RACE_RESULTS_CTES = PROCESSED_RESULTS_CTES + """,
rr_all AS (
  SELECT p.raceId AS race_id, ra.year AS race_year,
         d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
         k.name AS team, p.points, p.position, p.file_date
  FROM prepared p
  JOIN races ra ON p.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors k ON p.constructorId = k.constructorId
),
rr AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS latest FROM rr_all)
  WHERE file_date = latest
)"""

DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_year, driver_name, driver_nationality,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC)
            AS INTEGER) AS rank
FROM rr GROUP BY race_year, driver_name, driver_nationality
"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_year, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC)
            AS INTEGER) AS rank
FROM rr GROUP BY race_year, team
"""

RESULTS_TOTALS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT CAST(count(*) AS BIGINT) AS result_rows,
       CAST(count(DISTINCT driverId) AS BIGINT) AS distinct_drivers,
       CAST(sum(points) AS DOUBLE) AS total_points,
       max(points) AS max_points,
       CAST(sum(points) FILTER (WHERE position = 1) AS DOUBLE) AS winner_points
FROM processed
"""

AUDIT_PARTITION_COUNTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT raceId AS race_id, file_date, CAST(count(*) AS BIGINT) AS row_count
FROM processed GROUP BY raceId, file_date
"""

# Lap times as loaded: per (race, driver, lap) the latest drop's row; among
# differing rows of one drop the smallest by the remaining columns.
PROCESSED_LAPS_CTE = """
laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY file_date DESC, position ASC NULLS FIRST, time ASC NULLS FIRST, milliseconds ASC NULLS FIRST) AS rn
    FROM lap_times) WHERE rn = 1
)"""

LAP_RECORD_LEADERBOARD_SQL = "WITH " + PROCESSED_LAPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY milliseconds, raceId, driverId, lap) AS INTEGER) AS place,
       raceId AS race_id, driverId AS driver_id, lap, milliseconds
FROM laps WHERE milliseconds IS NOT NULL
ORDER BY milliseconds, raceId, driverId, lap
LIMIT 20
"""

FASTEST_LAP_RANKING_SQL = "WITH " + PROCESSED_LAPS_CTE + """,
best AS (
  SELECT raceId AS race_id, driverId AS driver_id, min(milliseconds) AS best_lap_ms,
         min(struct_pack(ms := milliseconds, no_lap := lap IS NULL, lap := lap)).lap AS best_lap
  FROM laps WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId
)
SELECT race_id, driver_id, best_lap_ms, best_lap,
       CAST(dense_rank() OVER (PARTITION BY race_id ORDER BY best_lap_ms) AS INTEGER) AS lap_rank
FROM best
"""

# Processed dimensions: ids renamed; the driver's name is forename, space, surname.
DIMENSION_CTES = """
p_drivers AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name, nationality FROM drivers
),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN date IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp
  FROM races
)"""

# Processed pit stops and qualifying: per key the latest drop's row; among
# differing rows of one drop the smallest by the remaining columns.
PROCESSED_STOPS_CTE = """
stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, stop
      ORDER BY file_date DESC, lap ASC NULLS FIRST, time ASC NULLS FIRST, duration ASC NULLS FIRST,
               milliseconds ASC NULLS FIRST) AS rn
    FROM pit_stops) WHERE rn = 1
)"""

PROCESSED_QUALIFYING_CTE = """
quali AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY qualifyId, raceId
      ORDER BY file_date DESC, driverId ASC NULLS FIRST, constructorId ASC NULLS FIRST, number ASC NULLS FIRST,
               position ASC NULLS FIRST, q1 ASC NULLS FIRST, q2 ASC NULLS FIRST, q3 ASC NULLS FIRST) AS rn
    FROM qualifying) WHERE rn = 1
)"""

ORPHAN_RESULTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT p.resultId AS result_id, p.raceId AS race_id, p.driverId AS driver_id, p.constructorId AS constructor_id,
       concat_ws(',', CASE WHEN ra.raceId IS NULL THEN 'race' END, CASE WHEN d.driverId IS NULL THEN 'driver' END,
                 CASE WHEN k.constructorId IS NULL THEN 'constructor' END) AS missing
FROM processed p
LEFT JOIN races ra ON p.raceId = ra.raceId
LEFT JOIN drivers d ON p.driverId = d.driverId
LEFT JOIN constructors k ON p.constructorId = k.constructorId
WHERE ra.raceId IS NULL OR d.driverId IS NULL OR k.constructorId IS NULL
"""

DRIVER_RESULT_COUNTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + DIMENSION_CTES + """
SELECT d.driver_id, d.name, d.nationality,
       CAST(count(p.resultId) AS BIGINT) AS result_count, CAST(sum(p.points) AS DOUBLE) AS total_points
FROM p_drivers d LEFT JOIN processed p ON p.driverId = d.driver_id
GROUP BY d.driver_id, d.name, d.nationality
"""

RACES_WITH_WINNERS_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + DIMENSION_CTES + """
SELECT r.race_id, r.race_year, r.name, p.driverId AS winner_driver_id, p.points AS winner_points
FROM p_races r LEFT JOIN processed p ON p.raceId = r.race_id AND p.position = 1
"""

GRID_VS_QUALIFYING_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + PROCESSED_QUALIFYING_CTE + """
SELECT coalesce(q.raceId, p.raceId) AS race_id, coalesce(q.driverId, p.driverId) AS driver_id,
       q.position AS qualifying_position, p.grid, p.position,
       CAST(CASE WHEN p.grid > 0 AND p.position IS NOT NULL THEN p.grid - p.position END AS INTEGER) AS places_gained
FROM quali q FULL OUTER JOIN processed p ON q.raceId = p.raceId AND q.driverId = p.driverId
"""

SCORING_DRIVERS_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + DIMENSION_CTES + """
SELECT driver_id, name, nationality FROM p_drivers d
WHERE EXISTS (SELECT 1 FROM processed p WHERE p.driverId = d.driver_id AND p.points > 0)
"""

DRIVER_SEASON_COMPARISON_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT driver_name,
       CAST(sum(points) FILTER (WHERE race_year = 2019) AS DOUBLE) AS points_a,
       CAST(count(*) FILTER (WHERE race_year = 2019) AS BIGINT) AS races_a,
       CAST(sum(points) FILTER (WHERE race_year = 2020) AS DOUBLE) AS points_b,
       CAST(count(*) FILTER (WHERE race_year = 2020) AS BIGINT) AS races_b
FROM rr WHERE race_year IN (2019, 2020) GROUP BY driver_name
"""

RACE_ENTRIES_UNION_SQL = ("WITH " + PROCESSED_RESULTS_CTES + "," + PROCESSED_QUALIFYING_CTE + ","
                          + PROCESSED_LAPS_CTE + """,
entries AS (
  SELECT raceId, driverId, 1 AS q, 0 AS r, 0 AS l FROM quali
  UNION ALL SELECT raceId, driverId, 0, 1, 0 FROM processed
  UNION ALL SELECT raceId, driverId, 0, 0, 1 FROM laps
)
SELECT raceId AS race_id, driverId AS driver_id, max(q) = 1 AS in_qualifying, max(r) = 1 AS in_results,
       max(l) = 1 AS in_laps
FROM entries GROUP BY raceId, driverId
""")

SESSION_CLASSIFICATIONS_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + PROCESSED_QUALIFYING_CTE + """
SELECT 'race' AS session, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       points, laps, CAST(NULL AS VARCHAR) AS q1
FROM processed
UNION ALL
SELECT 'qualifying', raceId, driverId, constructorId, position, CAST(NULL AS FLOAT), CAST(NULL AS INTEGER), q1
FROM quali
"""

# M:SS.mmm lap-time text in milliseconds, NULL for any other form.
_LAP_MS = """CASE WHEN regexp_full_match({c}, '([0-9]+):([0-5][0-9])\\.([0-9]{{3}})')
  THEN CAST(regexp_extract({c}, '^([0-9]+):', 1) AS BIGINT) * 60000
     + CAST(regexp_extract({c}, ':([0-5][0-9])\\.', 1) AS BIGINT) * 1000
     + CAST(regexp_extract({c}, '\\.([0-9]{{3}})$', 1) AS BIGINT) END"""

LAP_TIME_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT raceId AS race_id, driverId AS driver_id, lap, file_date, time, milliseconds,
         """ + _LAP_MS.format(c="time") + """ AS parsed_ms
  FROM lap_times)
WHERE parsed_ms IS NULL OR milliseconds IS NULL OR parsed_ms <> milliseconds
"""

PODIUM_OR_FASTEST_FINISHES_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, rank, points
FROM processed WHERE (position BETWEEN 1 AND 3) OR (rank = 1 AND position <= 10)
"""

DRIVER_NAME_PARTS_SQL = "WITH " + DIMENSION_CTES + """
SELECT driver_id, name,
       CAST(len(string_split(name, ' ')) AS INTEGER) AS word_count,
       string_split(name, ' ')[1] AS first_word,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS second_word,
       string_split(name, ' ')[-1] AS last_word
FROM p_drivers
"""

RACE_CALENDAR_SQL = "WITH " + DIMENSION_CTES + """
SELECT race_id, race_year, strftime(CAST(race_timestamp AS DATE), '%d-%m-%Y') AS race_day_text,
       CAST(CAST(race_timestamp AS DATE) - INTERVAL 2 DAY AS DATE) AS first_practice
FROM p_races
"""

LAP_POSITION_CHANGES_SQL = "WITH " + PROCESSED_LAPS_CTE + """
SELECT raceId AS race_id, driverId AS driver_id, lap, position,
       lag(position, 2) OVER w AS position_before,
       CAST(lag(position, 2) OVER w - position AS INTEGER) AS places_gained
FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ASC NULLS FIRST)
"""

PIT_STOP_INTERVALS_SQL = "WITH " + PROCESSED_STOPS_CTE + """
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, lead(lap) OVER w AS next_stop_lap,
       CAST(lead(lap) OVER w - lap AS INTEGER) AS laps_to_next
FROM stops WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ASC NULLS FIRST, stop ASC NULLS FIRST)
"""

QUALIFYING_PERCENTILES_SQL = "WITH " + PROCESSED_QUALIFYING_CTE + """,
timed AS (SELECT qualifyId, raceId, driverId, """ + _LAP_MS.format(c="q1") + """ AS q1_ms FROM quali)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, q1_ms,
       percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist
FROM timed WHERE q1_ms IS NOT NULL WINDOW w AS (PARTITION BY raceId ORDER BY q1_ms)
"""

DRIVER_LAP_STATS_SQL = "WITH " + PROCESSED_LAPS_CTE + """
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
       avg(milliseconds) OVER w AS avg_ms, CAST(sum(milliseconds) OVER w AS BIGINT) AS total_ms,
       min(milliseconds) OVER w AS min_ms, max(milliseconds) OVER w AS max_ms,
       CAST(milliseconds - min(milliseconds) OVER w AS INTEGER) AS delta_ms
FROM laps WINDOW w AS (PARTITION BY raceId, driverId)
"""

DRIVER_DEBUTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """,
starts AS (
  SELECT p.driverId, p.raceId, ra.year, ra.round, p.constructorId,
         row_number() OVER (PARTITION BY p.driverId
                            ORDER BY ra.year ASC NULLS FIRST, ra.round ASC NULLS FIRST, p.raceId ASC NULLS FIRST,
                                     p.constructorId ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY p.driverId) AS n
  FROM processed p JOIN races ra ON p.raceId = ra.raceId WHERE p.driverId IS NOT NULL
)
SELECT driverId AS driver_id, raceId AS race_id, year AS race_year, round, constructorId AS constructor_id,
       CAST(n AS BIGINT) AS starts
FROM starts WHERE rn = 1
"""

FASTEST_LAPS_PER_RACE_SQL = "WITH " + PROCESSED_LAPS_CTE + """
SELECT race_id, CAST(lap_place AS INTEGER) AS lap_place, driver_id, lap, milliseconds FROM (
  SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
         row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId ASC NULLS FIRST,
                            lap ASC NULLS FIRST) AS lap_place
  FROM laps WHERE milliseconds IS NOT NULL)
WHERE lap_place <= 3
"""

SEASON_SUMMARY_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_year, CAST(count(DISTINCT race_id) AS BIGINT) AS races,
       CAST(count(DISTINCT driver_name) AS BIGINT) AS drivers, CAST(count(DISTINCT team) AS BIGINT) AS teams,
       CAST(count(*) AS BIGINT) AS entries, CAST(sum(points) AS DOUBLE) AS total_points
FROM rr GROUP BY race_year
"""

DESCRIBE_LAP_TIMES_SQL = "WITH " + PROCESSED_LAPS_CTE + """
SELECT 'lap' AS column_name, CAST(count(lap) AS BIGINT) AS count, avg(lap) AS mean, stddev_samp(lap) AS stddev,
       CAST(min(lap) AS DOUBLE) AS min, CAST(max(lap) AS DOUBLE) AS max FROM laps
UNION ALL
SELECT 'position', count(position), avg(position), stddev_samp(position), min(position), max(position) FROM laps
UNION ALL
SELECT 'milliseconds', count(milliseconds), avg(milliseconds), stddev_samp(milliseconds), min(milliseconds),
       max(milliseconds) FROM laps
"""

AUDIT_DUPLICATE_RESULTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT 'raw' AS scope, file_date, raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS row_count
FROM results GROUP BY file_date, raceId, driverId HAVING count(*) > 1
UNION ALL
SELECT 'processed', CAST(NULL AS VARCHAR), raceId, driverId, CAST(count(*) AS BIGINT)
FROM processed GROUP BY raceId, driverId HAVING count(*) > 1
"""

DRIVER_TEAM_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_year, driver_name, driver_nationality, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC)
            AS INTEGER) AS rank
FROM rr GROUP BY race_year, driver_name, driver_nationality, team
"""

# Top-ten finishes of processed results, scored 11 minus position.
CALCULATED_CTE = """
calc AS (
  SELECT ra.year AS race_year, k.name AS team_name, p.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, p.raceId AS race_id, p.position, p.points,
         11 - p.position AS calculated_points
  FROM processed p
  JOIN races ra ON p.raceId = ra.raceId
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors k ON p.constructorId = k.constructorId
  WHERE p.position BETWEEN 1 AND 10
)"""


def dominance_sql(entity: str, periods, min_races: int) -> str:
    """Count, sum and average of calculated points per period and entity."""
    parts = []
    for name, lo, hi in periods:
        cond = " AND ".join(c for c in (f"race_year >= {lo}" if lo else "", f"race_year <= {hi}" if hi else "") if c)
        parts.append(f"""
SELECT '{name}' AS period, {entity}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points
FROM calc {"WHERE " + cond if cond else ""} GROUP BY {entity} HAVING count(*) >= {min_races}""")
    return "WITH " + PROCESSED_RESULTS_CTES + "," + CALCULATED_CTE + "\nUNION ALL".join(parts)


def trend_sql(entity: str, top: int, min_races: int) -> str:
    """Yearly count, sum and average for the entities ranked ``top`` or better all time."""
    return "WITH " + PROCESSED_RESULTS_CTES + "," + CALCULATED_CTE + f""",
ranked AS (
  SELECT {entity}, rank() OVER (ORDER BY CAST(sum(calculated_points) AS DOUBLE) / count(*) DESC) AS r
  FROM calc GROUP BY {entity} HAVING count(*) >= {min_races}
)
SELECT race_year, {entity}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points
FROM calc WHERE EXISTS (SELECT 1 FROM ranked WHERE ranked.r <= {top}
                         AND ranked.{entity} IS NOT DISTINCT FROM calc.{entity})
GROUP BY race_year, {entity}
"""


DOMINANT_DRIVERS_SQL = dominance_sql(
    "driver_name", (("all", None, None), ("2011-2020", 2011, 2020), ("2001-2010", 2001, 2010)), 50)
DOMINANT_TEAMS_SQL = dominance_sql(
    "team_name", (("all", None, None), ("2011-2020", 2011, 2020), ("2001-2011", 2001, 2011)), 100)
DOMINANT_DRIVER_TREND_SQL = trend_sql("driver_name", 10, 50)
DOMINANT_TEAM_TREND_SQL = trend_sql("team_name", 5, 100)

APPROX_SEASON_DRIVERS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT ra.year AS race_year, CAST(count(*) AS BIGINT) AS results_exact,
       CAST(count(DISTINCT p.driverId) AS BIGINT) AS drivers, CAST(count(DISTINCT p.constructorId) AS BIGINT) AS teams
FROM processed p JOIN races ra ON p.raceId = ra.raceId GROUP BY ra.year
"""

# Row counts of the eight processed tables once every drop is loaded.
PROCESSED_COUNTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(*) FROM processed
UNION ALL SELECT 'pit_stops', count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops)
UNION ALL SELECT 'lap_times', count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)
UNION ALL SELECT 'qualifying', count(*) FROM (SELECT DISTINCT qualifyId, raceId FROM qualifying)
"""
INGEST_DROP_SQL = PROCESSED_COUNTS_SQL
REPLAY_ALL_DROPS_SQL = PROCESSED_COUNTS_SQL

RACE_NAME_VARIANTS_SQL = """
SELECT upper(name) AS name_key, list_sort(list(DISTINCT name)) AS spellings, CAST(count(*) AS BIGINT) AS race_count
FROM races WHERE name IS NOT NULL GROUP BY upper(name) HAVING count(DISTINCT name) > 1
"""

_DURATION_MS = """CASE
  WHEN regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?')
    THEN CAST(round(CAST(duration AS DECIMAL(12,3)) * 1000) AS BIGINT)
  WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9](\\.[0-9]+)?')
    THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
       + CAST(round(CAST(split_part(duration, ':', 2) AS DECIMAL(12,3)) * 1000) AS BIGINT)
END"""

PIT_STOP_SUMMARY_SQL = "WITH " + PROCESSED_STOPS_CTE + """
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS stops,
       sum(""" + _DURATION_MS + """) / 1000.0 AS total_seconds,
       min(""" + _DURATION_MS + """) / 1000.0 AS fastest_seconds,
       max(""" + _DURATION_MS + """) / 1000.0 AS slowest_seconds
FROM stops GROUP BY raceId, driverId
"""


def _refresh_standings_sql(keys: str) -> str:
    """Standings as the per-drop refresh leaves them.

    After each drop the stored race results are the latest batch rows per
    (race, driver name) of the drops so far; every season those results touch
    is recomputed and upserted, so per key the newest recomputation holding
    it survives.
    """
    return "WITH " + RACE_RESULTS_CTES + f""",
drops AS (SELECT DISTINCT file_date AS d FROM results),
rr_at AS (
  SELECT dr.d, x.* FROM drops dr, LATERAL (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS latest
      FROM rr_all WHERE file_date <= dr.d)
    WHERE file_date = latest) x
),
touched AS (SELECT DISTINCT d, race_year FROM rr_at WHERE file_date = d),
recomputed AS (
  SELECT r.d, r.race_year, {keys},
         CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
         CAST(rank() OVER (PARTITION BY r.d, r.race_year
                           ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC)
              AS INTEGER) AS rank
  FROM rr_at r JOIN touched t ON r.d = t.d AND r.race_year = t.race_year
  GROUP BY r.d, r.race_year, {keys}
)
SELECT race_year, {keys}, total_points, wins, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY race_year, {keys} ORDER BY d DESC) AS rn FROM recomputed)
WHERE rn = 1
"""


REFRESH_DRIVER_STANDINGS_SQL = _refresh_standings_sql("driver_name, driver_nationality")
REFRESH_CONSTRUCTOR_STANDINGS_SQL = _refresh_standings_sql("team")

# Row counts of every stored table after a full reload: the processed tables,
# race results, both refreshed standings, and the calculated results, which
# hold each (driver, race) key that any drop's top-ten batch carried.
FULL_RELOAD_SQL = f"""
SELECT * FROM ({PROCESSED_COUNTS_SQL})
UNION ALL SELECT 'race_results', (SELECT count(*) FROM (WITH {RACE_RESULTS_CTES} SELECT * FROM rr))
UNION ALL SELECT 'driver_standings', (SELECT count(*) FROM ({REFRESH_DRIVER_STANDINGS_SQL}))
UNION ALL SELECT 'constructor_standings', (SELECT count(*) FROM ({REFRESH_CONSTRUCTOR_STANDINGS_SQL}))
UNION ALL SELECT 'calculated_race_results', (SELECT count(*) FROM (WITH {PROCESSED_RESULTS_CTES}
  SELECT DISTINCT p.driverId, p.raceId FROM prepared p
  JOIN races ra ON p.raceId = ra.raceId
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors k ON p.constructorId = k.constructorId
  WHERE p.position BETWEEN 1 AND 10))
"""

# The calculated results after merging each drop's top-ten batch, without the
# run-time stamps: season, team and name come from the batch that first held
# the key, the scores from the latest one; ``merged`` tells whether a later
# batch matched the key (its update stamp is then set).
CALCULATED_REFRESH_VALUES_SQL = "WITH " + PROCESSED_RESULTS_CTES + """,
batches AS (
  SELECT p.file_date, ra.year AS race_year, k.name AS team_name, p.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, p.raceId AS race_id, p.position, p.points,
         11 - p.position AS calculated_points
  FROM prepared p
  JOIN races ra ON p.raceId = ra.raceId
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors k ON p.constructorId = k.constructorId
  WHERE p.position BETWEEN 1 AND 10
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS first_rn,
         row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS last_rn,
         count(*) OVER (PARTITION BY driver_id, race_id) AS n
  FROM batches
)
SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
       CAST(l.calculated_points AS INTEGER) AS calculated_points, f.n > 1 AS merged
FROM ranked f JOIN ranked l
  ON f.driver_id IS NOT DISTINCT FROM l.driver_id AND f.race_id IS NOT DISTINCT FROM l.race_id
WHERE f.first_rn = 1 AND l.last_rn = 1
"""

# Race results without the run-time stamp: every column the job returns but created_date.
RACE_RESULTS_VALUES_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + DIMENSION_CTES + """,
rows AS (
  SELECT p.raceId AS race_id, r.race_year, r.name AS race_name, r.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, dr.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, p.grid, p.fastestLap AS fastest_lap,
         p.time AS race_time, p.points, p.position, p.file_date
  FROM prepared p
  JOIN p_races r ON p.raceId = r.race_id
  JOIN circuits c ON r.circuit_id = c.circuitId
  JOIN p_drivers d ON p.driverId = d.driver_id
  JOIN drivers dr ON p.driverId = dr.driverId
  JOIN constructors k ON p.constructorId = k.constructorId
)
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS latest FROM rows)
WHERE file_date = latest
"""

# Calculated results without the run-time stamps.
CALCULATED_VALUES_SQL = "WITH " + PROCESSED_RESULTS_CTES + "," + CALCULATED_CTE + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points,
       CAST(calculated_points AS INTEGER) AS calculated_points
FROM calc
"""

# The processed fact tables without the run-time stamp, as loaded drop by drop.
PROCESSED_FACT_VALUES_SQL = {
    "results": "WITH " + PROCESSED_RESULTS_CTES + """
SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points,
       laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, file_date FROM processed""",
    "pit_stops": "WITH " + PROCESSED_STOPS_CTE + """
SELECT raceId, driverId, stop, lap, time, duration, milliseconds, file_date FROM stops""",
    "lap_times": "WITH " + PROCESSED_LAPS_CTE + """
SELECT raceId, driverId, lap, position, time, milliseconds, file_date FROM laps""",
    "qualifying": "WITH " + PROCESSED_QUALIFYING_CTE + """
SELECT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date FROM quali""",
}
