"""Expected-result SQL for the results change and history jobs, written for DuckDB.

Each constant is a self-contained query over the raw feed tables that
states the table a job leaves behind.
"""

from dropwise.plans.racing_sql import PROCESSED_RESULTS_CTES, RACE_RESULTS_CTES

SHORT = "resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date"

RESCORE_TOP_TEN_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position,
       CASE WHEN position <= 10 THEN CAST(21 - position AS FLOAT) ELSE points END AS points, file_date
FROM processed
"""

DELETE_OUTSIDE_TOP_TEN_SQL = "WITH " + PROCESSED_RESULTS_CTES + f"""
SELECT {SHORT} FROM processed
WHERE NOT coalesce(position > 10, false) AND NOT coalesce(points = 0, false)
"""

# Each race holds the rows of the latest drop that carried it.
OVERWRITE_RACE_PARTITIONS_SQL = "WITH " + PROCESSED_RESULTS_CTES + f"""
SELECT {SHORT} FROM (
  SELECT *, max(file_date) OVER (PARTITION BY raceId) AS latest FROM prepared)
WHERE file_date = latest
"""

RELOAD_RACE_PARTITIONS_SQL = "WITH " + PROCESSED_RESULTS_CTES + f""",
named AS (SELECT DISTINCT raceId FROM results WHERE file_date = '2021-03-28' AND raceId IS NOT NULL)
SELECT {SHORT} FROM processed WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM named)
UNION ALL
SELECT {SHORT} FROM prepared WHERE file_date = '2021-04-18' AND raceId IN (SELECT raceId FROM named)
"""

EXTERNAL_RESULTS_TABLE_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, points, file_date FROM processed
"""

SEASON_RESULTS_VIEWS_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_id, driver_name, team, points, position FROM rr WHERE race_year = 2020
"""

RESULTS_2020_COPY_SQL = "WITH " + RACE_RESULTS_CTES + """
SELECT race_id, driver_name, team, points, position FROM rr WHERE race_year = 2020
UNION ALL
SELECT race_id, driver_name, team, points, position FROM rr WHERE race_year = 2020
"""

# The processed results after each drop: version 0, 1, 2 in drop order.
VERSIONS_CTES = """
drops AS (
  SELECT file_date AS drop_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version
  FROM (SELECT DISTINCT file_date FROM results)
),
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
snaps AS (
  SELECT d.version, p.* EXCLUDE (rn) FROM drops d, LATERAL (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
    FROM prepared WHERE file_date <= d.drop_date) p
  WHERE p.rn = 1
),
states AS (
  SELECT *, struct_pack(driverId, constructorId, number, grid, position, positionText, positionOrder, points,
                        laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed,
                        file_date) AS content
  FROM snaps
),
starts AS (
  SELECT *, CASE WHEN lag(version) OVER w = version - 1 AND lag(content) OVER w IS NOT DISTINCT FROM content
                 THEN 0 ELSE 1 END AS starts_run
  FROM states WINDOW w AS (PARTITION BY resultId, raceId ORDER BY version)
),
runs AS (
  SELECT *, sum(starts_run) OVER (PARTITION BY resultId, raceId ORDER BY version
                                  ROWS UNBOUNDED PRECEDING) AS run
  FROM starts
),
history AS (
  SELECT resultId, raceId, arg_min(content, version) AS content, min(version) AS valid_from,
         CASE WHEN max(version) < (SELECT max(version) FROM drops) THEN max(version) + 1 END AS valid_to
  FROM runs GROUP BY resultId, raceId, run
)"""

_HISTORY_COLUMNS = """resultId AS result_id, raceId AS race_id, content.driverId AS driver_id,
       content.position AS position, content.points AS points, content.file_date AS file_date,
       CAST(valid_from AS INTEGER) AS valid_from, CAST(valid_to AS INTEGER) AS valid_to"""

RESULTS_HISTORY_SQL = "WITH " + VERSIONS_CTES + f"\nSELECT {_HISTORY_COLUMNS} FROM history\n"

RESULTS_AS_OF_VERSION_SQL = "WITH " + VERSIONS_CTES + f"""
SELECT {SHORT} FROM snaps WHERE version = 1
"""

RESULTS_AS_OF_TIMESTAMP_SQL = "WITH " + VERSIONS_CTES + f"""
SELECT {SHORT} FROM snaps
WHERE version = (SELECT max(version) FROM drops WHERE CAST(drop_date AS TIMESTAMP) <= TIMESTAMP '2021-04-01 00:00:00')
"""

RESULTS_HISTORY_SUMMARY_SQL = "WITH " + VERSIONS_CTES + """
SELECT d.version, CAST(d.drop_date AS TIMESTAMP) AS loaded_at,
       CASE WHEN d.version = 0 THEN 'WRITE' ELSE 'MERGE' END AS operation,
       CAST((SELECT count(*) FROM history h WHERE h.valid_from = d.version) AS BIGINT) AS rows_added,
       CAST((SELECT count(*) FROM history h WHERE h.valid_to = d.version) AS BIGINT) AS rows_removed
FROM drops d
"""

# Deleting disqualified rows and restoring the last version leaves that version.
RESULTS_RESTORE_SQL = "WITH " + VERSIONS_CTES + f"""
SELECT {SHORT} FROM snaps WHERE version = (SELECT max(version) FROM drops)
"""

RESULTS_HISTORY_EXPIRE_SQL = "WITH " + VERSIONS_CTES + f"""
SELECT {_HISTORY_COLUMNS} FROM history h
WHERE valid_to IS NULL
   OR (SELECT CAST(drop_date AS TIMESTAMP) FROM drops d WHERE d.version = h.valid_to)
      >= TIMESTAMP '2021-04-20 00:00:00' - INTERVAL 168 HOUR
"""

STREAM_INGEST_RESULTS_SQL = "WITH " + PROCESSED_RESULTS_CTES + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       positionText AS position_text, points, laps, time, milliseconds, file_date
FROM processed
"""
