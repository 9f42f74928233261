"""Column expressions for dates, times and durations written as text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; text in an unexpected form gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day written exactly as HH:mm:ss (hours 00-23).
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap or session time written as M:SS.mmm (seconds below 60, three-digit milliseconds).
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
# 'yyyy-MM-dd HH:mm:ss', optionally followed by '.' and 1 to 6 digits.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# A decimal number with an optional sign, and a whole number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def timestamp_from_date_and_time(date: Column, time: Column) -> Column:
    """A UTC timestamp from a date and ``HH:mm:ss`` text; NULL for any other form."""
    ok = date.isNotNull() & time.rlike(TIME_OF_DAY)
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of ``M:SS.mmm`` text as a long; NULL for any other form."""
    ok = F.coalesce(text.rlike(LAP_TIME), F.lit(False))
    minutes = F.regexp_extract(text, LAP_TIME, 1).cast("long")
    seconds = F.regexp_extract(text, LAP_TIME, 2).cast("long")
    millis = F.regexp_extract(text, LAP_TIME, 3).cast("long")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def parse_date_time(text: Column) -> Column:
    """A timestamp from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text, else NULL."""
    ok = F.coalesce(text.rlike(DATE_TIME), F.lit(False))
    return F.when(ok, F.try_to_timestamp(text))


def decimal_text_to_double(text: Column) -> Column:
    """A double from decimal text with an optional sign, else NULL."""
    ok = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    return F.when(ok, text.try_cast("double"))


def whole_text_to_int(text: Column) -> Column:
    """An int from whole-number text, else NULL (also when out of range)."""
    ok = F.coalesce(text.rlike(WHOLE_TEXT), F.lit(False))
    return F.when(ok, text.try_cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, truncated to the second."""
    return F.unix_seconds(ts)


def round_half_up(value: Column, scale: int, precision: int = 38, work_scale: int = 12) -> Column:
    """Round half away from zero on the exact decimal value, as a decimal.

    Doubles are first turned into the decimal that their shortest text
    shows, so 1.005 rounds to 1.01 as a person expects.
    """
    return F.round(value.cast(f"decimal({precision},{work_scale})"), scale)


def to_micro(value: Column) -> Column:
    """A number in millionths as a long, exact for values with up to six decimals."""
    return F.round(value.cast("decimal(38,12)") * F.lit(1000000)).cast("long")


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, in exact long arithmetic (``den > 0``)."""
    a = F.abs(num) * 2 + den
    b = den * 2
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def micro_to_places(micro: Column, places: int, divisor: int = 1) -> Column:
    """``micro / 10**6 / divisor`` rounded half up to ``places``, in units of ``10**-places``."""
    return div_half_up(micro * F.lit(10 ** places), F.lit(divisor * 10 ** 6))


def mean_to_places(units_sum: Column, count: Column, places: int) -> Column:
    """The mean of values given in units of ``10**-places``, rounded half up, as a double."""
    return F.when(count > 0, div_half_up(units_sum, count) / F.lit(10.0 ** places))
