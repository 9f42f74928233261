"""Expected-result SQL for the queue and weather jobs, written for DuckDB.

Each constant is a self-contained query over the raw ``tickets`` and
``weather_responses`` tables. Rounding is done in integer arithmetic so that
half-way cases round away from zero exactly, as the Spark jobs do.
"""

_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
_DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
_WHOLE = "[+-]?[0-9]+"


def _time(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN try_cast({c} AS TIMESTAMP) END AS {c}"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN try_cast({c} AS DOUBLE) END AS {c}"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_WHOLE}') THEN try_cast({c} AS INTEGER) END AS {c}"


_TEXT = ("id", "master_code", "area_code", "group_name", "group_number", "desk_number", "ticket_number",
         "ticket_uuid", "status", "resolution", "lang_code", "external_id", "mobile_tracked", "metadata")

# Typed tickets: empty text is NULL; times, durations and counts cast from text of the right form.
TYPED_TICKETS_CTE = """
typed AS (
  SELECT """ + ",\n         ".join(
    [f"nullif({c}, '') AS {c}" for c in _TEXT]
    + [_time(f"nullif({c}, '')").replace(f"AS nullif({c}, '')", f"AS {c}") for c in
       ("time_generated", "time_called", "time_processed")]
    + [_double(f"nullif({c}, '')").replace(f"AS nullif({c}, '')", f"AS {c}") for c in ("dur_approach", "dur_service")]
    + [_int(f"nullif({c}, '')").replace(f"AS nullif({c}, '')", f"AS {c}") for c in
       ("queue_length", "count_desks", "priority")]
) + """
  FROM tickets
),
waits AS (
  SELECT *, CAST(floor(epoch(time_called)) AS BIGINT) - CAST(floor(epoch(time_generated)) AS BIGINT)
            AS waiting_seconds
  FROM typed
)"""


def _half_up(num: str, den: str) -> str:
    """num / den rounded half away from zero, for integers with den > 0."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _micro(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)) * 1000000) AS BIGINT)"


WAIT_HUNDREDTHS = _half_up("waiting_seconds * 100", "60")
SERVICE_HUNDREDTHS = _half_up(_micro("dur_service") + " * 100", "60000000")
SERVICE_TENTHS = _half_up(_micro("dur_service") + " * 10", "60000000")

TICKET_WAITING_TIME_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT id, area_code, group_name, desk_number, waiting_seconds, waiting_seconds / 60.0 AS waiting_minutes
FROM waits
"""

TICKET_SERVICE_TIME_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT id, area_code, group_name, desk_number, dur_service / 60.0 AS service_minutes,
       """ + SERVICE_HUNDREDTHS + """ / 100.0 AS service_minutes_2
FROM typed
"""

DESK_SERVICE_TOTALS_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT area_code, group_name, desk_number, sum(""" + SERVICE_TENTHS + """) / 10.0 AS total_service_minutes,
       CAST(count(id) AS BIGINT) AS ticket_count
FROM typed GROUP BY area_code, group_name, desk_number
"""

DESK_WAITING_AVERAGE_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT area_code, group_name, desk_number, avg(waiting_seconds / 60.0) AS avg_waiting_minutes,
       CAST(count(id) AS BIGINT) AS ticket_count
FROM waits GROUP BY area_code, group_name, desk_number
"""

AREA_WAITING_AVERAGE_SQL = "WITH " + TYPED_TICKETS_CTE + """
SELECT area_code, CAST(sum(w2) AS DOUBLE) / count(w2) / 100.0 AS avg_waiting_minutes,
       CAST(count(w2) AS BIGINT) AS ticket_count
FROM (SELECT area_code, """ + WAIT_HUNDREDTHS + """ AS w2 FROM waits) GROUP BY area_code
"""

DISTINCT_TICKETS_SQL = """
SELECT DISTINCT id, master_code, area_code, group_name, group_number, desk_number, ticket_number, ticket_uuid,
       time_generated, time_called, time_processed, dur_approach, dur_service, queue_length, count_desks, status,
       resolution, lang_code, external_id, mobile_tracked, priority, metadata
FROM tickets
"""

PARSE_TICKET_METADATA_SQL = """
SELECT id,
       CASE WHEN json_type(metadata, '$.src') = 'VARCHAR' THEN json_extract_string(metadata, '$.src') END AS src,
       CASE WHEN json_type(metadata, '$.v') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(metadata, '$.v') AS INTEGER) END AS v,
       CASE WHEN json_type(metadata, '$.note') = 'VARCHAR'
            THEN CAST(length(json_extract_string(metadata, '$.note')) AS INTEGER) END AS note_chars
FROM tickets
WHERE metadata IS NOT NULL AND json_valid(metadata) AND json_type(metadata) = 'OBJECT'
"""


def _num(doc: str, key: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, '$.{key}') AS DOUBLE) END")


def _txt(doc: str, key: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{key}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') END"


WEATHER_DAILY_CTE = """
days AS (
  SELECT request_id, fetched_at, body, unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS day
  FROM weather_responses
  WHERE json_valid(body) AND json_type(body, '$.days') = 'ARRAY'
),
weather AS (
  SELECT request_id, timezone('UTC', fetched_at) AS fetched_at,
         """ + _num("body", "latitude") + """ AS latitude, """ + _num("body", "longitude") + """ AS longitude,
         """ + _txt("body", "resolvedAddress") + """ AS resolved_address,
         """ + _txt("body", "timezone") + """ AS timezone, """ + _num("body", "tzoffset") + """ AS tzoffset,
         """ + _txt("day", "datetime") + """ AS datetime,
         """ + _num("day", "feelslike") + """ AS feelslike, """ + _num("day", "pressure") + """ AS pressure,
         """ + _num("day", "temp") + """ AS temperature, """ + _num("day", "snow") + """ AS snow,
         """ + _num("day", "windspeed") + """ AS windspeed, """ + _num("day", "visibility") + """ AS visibility
  FROM days
)"""

WEATHER_DAILY_SQL = "WITH " + WEATHER_DAILY_CTE + "\nSELECT * FROM weather\n"

WEATHER_DAY_CONFLICTS_SQL = "WITH " + WEATHER_DAILY_CTE + """
SELECT datetime, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT request_id) AS BIGINT) AS response_count,
       CAST(count(DISTINCT temperature) AS BIGINT) AS distinct_temperatures,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM weather GROUP BY datetime HAVING count(*) > 1
"""

JOINED_CTE = TYPED_TICKETS_CTE + "," + WEATHER_DAILY_CTE + """,
one_day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime
                                 ORDER BY fetched_at DESC NULLS LAST, request_id DESC NULLS LAST) AS rn
    FROM weather) WHERE rn = 1
),
joined AS (
  SELECT w.id, w.area_code, w.group_name, w.desk_number, w.time_generated, w.time_called, w.dur_service,
         w.status, w.waiting_seconds, d.datetime, d.temperature, d.snow, d.feelslike, d.pressure, d.windspeed,
         d.visibility
  FROM waits w JOIN one_day d ON strftime(w.time_generated, '%Y-%m-%d') = d.datetime
)"""

TICKETS_WITH_WEATHER_SQL = "WITH " + JOINED_CTE + """
SELECT * EXCLUDE (waiting_seconds) FROM joined
"""


def _area_weather(measure: str, name: str) -> str:
    snow = _half_up(_micro("snow") + " * 100", "1000000")
    temp = _half_up(_micro("temperature") + " * 100", "1000000")
    return "WITH " + JOINED_CTE + f"""
SELECT area_code,
       {_half_up(f"sum({measure})", f"count({measure})")} / 100.0 AS {name},
       {_half_up(f"sum({snow})", f"count({snow})")} / 100.0 AS avg_snow,
       {_half_up(f"sum({temp})", f"count({temp})")} / 100.0 AS avg_temperature,
       max(datetime) AS latest_weather_date
FROM joined GROUP BY area_code
"""


AREA_WAITING_WEATHER_SQL = _area_weather(WAIT_HUNDREDTHS, "avg_waiting_minutes")
AREA_SERVICE_WEATHER_SQL = _area_weather(SERVICE_HUNDREDTHS, "avg_service_minutes")
