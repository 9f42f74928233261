"""Expected-result SQL for the forecast jobs, written for DuckDB.

Regular expressions that hold for documents without comments, nested fields or
quotes inside attributes, over the raw ``forecast_docs`` table.
"""

from dropwise.plans.forecasts import NUMBER

# The first DataRecord element and its content, any namespace prefix.
DATA_RECORD = r"(?s)<(?:[\w.-]+:)?DataRecord\b[^>]*>(.*?)</(?:[\w.-]+:)?DataRecord\s*>"
# The attribute text of each field element.
FIELD_ATTRS = r"<(?:[\w.-]+:)?field\b([^>]*?)/?>"
NAME_ATTR = r"""(?:^|\s)name\s*=\s*["']([^"']*)["']"""
HREF_ATTR = r"""(?:^|\s)(?:[\w.-]+:)?href\s*=\s*["']([^"']*)["']"""
# The text of the first doubleOrNilReasonTupleList element.
TUPLE_LIST = r"(?s)<(?:[\w.-]+:)?doubleOrNilReasonTupleList\b[^>]*>(.*?)</(?:[\w.-]+:)?doubleOrNilReasonTupleList\s*>"
# The five predefined XML entities, as written and as meant.
XML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


def _decode(expr: str) -> str:
    for written, meant in XML_ENTITIES:
        expr = f"replace({expr}, '{written}', '{_q(meant)}')"
    return expr


def _attr(expr: str, pattern: str) -> str:
    return _decode(f"CASE WHEN regexp_matches({expr}, '{_q(pattern)}') THEN regexp_extract({expr}, '{_q(pattern)}', 1) END")


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '{_q(NUMBER)}') THEN try_cast(trim({expr}) AS DOUBLE) END"


FIELD_LISTS_CTE = f"""
fields AS (
  SELECT doc_id, regexp_extract_all(regexp_extract(xml, '{_q(DATA_RECORD)}', 1), '{_q(FIELD_ATTRS)}', 1) AS attrs
  FROM forecast_docs WHERE regexp_matches(xml, '{_q(DATA_RECORD)}')
)"""

LINES_CTE = f"""
lines AS (
  SELECT doc_id, list_filter(list_transform(string_split_regex(regexp_extract(xml, '{_q(TUPLE_LIST)}', 1),
                                                               '\\r?\\n|\\r'), lambda s: trim(s)), lambda s: s <> '') AS ls
  FROM forecast_docs WHERE regexp_matches(xml, '{_q(TUPLE_LIST)}')
),
line_rows AS (
  SELECT doc_id, unnest(ls) AS line, generate_subscripts(ls, 1) AS line_index FROM lines
)"""

FORECAST_FIELDS_SQL = "WITH " + FIELD_LISTS_CTE + """,
rows AS (SELECT doc_id, unnest(attrs) AS a, generate_subscripts(attrs, 1) AS i FROM fields)
SELECT doc_id, CAST(i AS INTEGER) AS field_index, """ + _attr("a", NAME_ATTR) + """ AS name,
       """ + _attr("a", HREF_ATTR) + """ AS href
FROM rows
"""

FORECAST_TUPLES_SQL = "WITH " + LINES_CTE + """,
vals AS (SELECT doc_id, line_index, string_split_regex(line, '\\s+') AS vs FROM line_rows)
SELECT doc_id, CAST(line_index AS INTEGER) AS line_index, CAST(generate_subscripts(vs, 1) AS INTEGER) AS value_index,
       unnest(vs) AS value
FROM vals
"""

FORECAST_TABLE_SQL = "WITH " + FIELD_LISTS_CTE + "," + LINES_CTE + """,
named AS (
  SELECT doc_id, list_transform(attrs, lambda a: """ + _attr("a", NAME_ATTR) + """) AS names FROM fields
),
vals AS (
  SELECT l.doc_id, l.line_index, string_split_regex(l.line, '\\s+') AS vs, coalesce(n.names, []) AS names
  FROM line_rows l LEFT JOIN named n ON l.doc_id = n.doc_id
)
SELECT doc_id, CAST(line_index AS INTEGER) AS line_index,
       """ + _number("CASE WHEN list_position(names, 'Temperature') > 0 "
                     "THEN vs[list_position(names, 'Temperature')] END") + """ AS temperature,
       """ + _number("CASE WHEN list_position(names, 'WindSpeedMS') > 0 "
                     "THEN vs[list_position(names, 'WindSpeedMS')] END") + """ AS wind_speed_ms
FROM vals WHERE len(vs) = len(names)
"""
