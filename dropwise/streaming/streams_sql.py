"""Expected-result SQL for the streaming jobs once every file is read, for DuckDB."""

from dropwise.plans.queues_sql import TYPED_TICKETS_CTE

STREAM_AREA_WAITING_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT area_code, CAST(time_generated AS DATE) AS day, CAST(count(*) AS BIGINT) AS ticket_count,
       CAST(count(waiting_seconds) AS BIGINT) AS called_count, avg(waiting_seconds / 60.0) AS avg_waiting_minutes
FROM waits WHERE time_generated IS NOT NULL
GROUP BY area_code, CAST(time_generated AS DATE)
"""

# The latest lap compares (lap, file_date, position) with NULL below any value.
LIVE_RACE_ORDER_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, max(lap) AS last_lap,
       max(struct_pack(a := lap IS NOT NULL, b := lap, c := file_date IS NOT NULL, d := file_date,
                       e := position IS NOT NULL, f := position)).f AS position,
       CAST(count(DISTINCT lap) AS BIGINT) AS laps_seen
FROM lap_times GROUP BY raceId, driverId
"""
