"""Time parsing and shifting as native Spark expressions (no Python UDFs).

All functions return Columns, so they stay inside whole-stage codegen and
never leave the JVM. Unreadable input gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Leading 'YYYY-MM-DD', a space or 'T', then 'HH:MM:SS'; anything after it
# (a fraction, 'Z', '+00:00') is ignored by the seconds-of-day rule.
_DAY_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})"
# The same with an optional fraction of a second and an optional zone suffix,
# for readers that need the instant.
_INSTANT = (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})"
            r"(?:\.(\d{1,9}))?\s*(Z|[+-]\d{2}:?\d{2})?$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_of_day(c, dtype: DataType | None = None) -> Column:
    """Seconds since midnight of a record time: ``h*3600 + m*60 + s``.

    Text must start (after trimming) with a date, a space or ``T``, and a
    time; a fraction is cut off, never rounded, and any zone suffix is
    ignored without shifting. Other text, empty text or null gives null.
    Timestamp input uses its wall-clock fields. The date never matters,
    so records of different days share one 0..86399 axis.
    """
    c = _col(c)
    if dtype is not None and not isinstance(dtype, StringType):
        return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")
    s = F.trim(c.cast("string"))

    def part(i):
        return F.regexp_extract(s, _DAY_TIME, i).try_cast("int")

    matched = s.rlike(_DAY_TIME)
    return F.when(matched, part(4) * 3600 + part(5) * 60 + part(6)).cast("int")


def parse_utc(c) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS[.fffffffff][Z|+HH:MM]`` as a UTC wall-clock
    ``TIMESTAMP_NTZ``.

    A fraction of up to 9 digits is kept to the microsecond (cut, not
    rounded), and a zone suffix is honoured by moving the time to UTC.
    Invalid dates such as February 30th give null.
    """
    s = F.trim(_col(c).cast("string"))

    def part(i):
        return F.regexp_extract(s, _INSTANT, i)

    fraction = F.rpad(part(7), 6, "0").substr(1, 6)
    seconds = (part(6).try_cast("int")
               + F.when(part(7) == "", F.lit(0)).otherwise(fraction.try_cast("int")) / 1e6)
    local = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), seconds.cast("decimal(16,6)"))
    zone = F.regexp_replace(part(8), ":", "")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (zone.substr(2, 2).try_cast("int") * 60 + zone.substr(4, 2).try_cast("int")))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), zone_minutes, F.lit(0))
    return F.when(s.rlike(_INSTANT), utc)


def shift_back(ts, years: int, months: int, days: int) -> Column:
    """Subtract a calendar offset: years and months first, with the day of
    month clamped to the month's end, then days. Works on ``TIMESTAMP_NTZ``
    so no session time zone is involved."""
    return _col(ts) - F.make_interval(F.lit(years), F.lit(months), F.lit(0), F.lit(days))


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to a wall-clock UTC
    timestamp, rounded down; negative before 1970. Zone-independent."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def timestamp_from_millis(c) -> Column:
    """Epoch milliseconds to a whole-second timestamp."""
    return F.timestamp_seconds(F.floor(_col(c) / 1000))


def with_seconds_of_day(df, col: str, out: str | None = None):
    """Replace (or add as ``out``) a column by its seconds of day."""
    dtype = df.schema[col].dataType
    return df.withColumn(out or col, seconds_of_day(col, dtype))


def shift_time(df, col: str, years: int, months: int, days: int, out: str | None = None):
    """Parse a UTC time column and shift it back by a calendar offset."""
    return df.withColumn(out or col, shift_back(parse_utc(col), years, months, days))


def with_epoch_seconds(df, col: str, out: str | None = None):
    return df.withColumn(out or col, epoch_seconds(col))


def with_timestamp(df, col: str, out: str | None = None):
    return df.withColumn(out or col, timestamp_from_millis(col))
