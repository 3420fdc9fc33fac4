"""Text rendering and parsing of scalar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(c: Column) -> Column:
    """Plain decimal text of a double: '3.0', '1234567.89', '10000000.0' (no exponent
    for ordinary magnitudes)."""
    java = c.cast("string")
    integral = F.when((F.abs(c) < 1e15) & (c == F.floor(c)), F.concat(F.floor(c).cast("bigint").cast("string"), F.lit(".0")))
    plain = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,17)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.coalesce(integral, F.when(F.instr(java, "E") > 0, plain), java)


def value_text(c: Column, dt: T.DataType) -> Column:
    """Text of a value in its usual form: booleans 'true'/'false', numbers in decimal."""
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF); ``trim`` removes only spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Accepted date-time spellings: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, MM/dd/yyyy.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$"
_US = r"^(\d{2})/(\d{2})/(\d{4})$"


def parse_datetime(c: Column) -> Column:
    """Parse trimmed text in the accepted spellings to ``timestamp_ntz``; anything else,
    including impossible dates such as 2025-13-45, is NULL."""
    s = strip_ws(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    def num(pattern: str, i: int, default: int = 0) -> Column:
        v = part(pattern, i)
        return F.when(v == "", F.lit(default)).otherwise(v.cast("int"))

    iso = F.try_make_timestamp_ntz(
        num(_ISO, 1), num(_ISO, 2), num(_ISO, 3), num(_ISO, 4), num(_ISO, 5), num(_ISO, 6).cast("decimal(16,6)")
    )
    us = F.try_make_timestamp_ntz(num(_US, 3), num(_US, 1), num(_US, 2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(s.rlike(_ISO), iso).when(s.rlike(_US), us)


DAY_MICROS = 86_400_000_000


def whole_days_between(start: Column, end: Column) -> Column:
    """floor((end - start) in days), counting whole 24-hour periods; negative allowed."""

    return F.floor((ntz_micros(end) - ntz_micros(start)) / F.lit(DAY_MICROS)).cast("bigint")


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall-clock value,
    independent of the session time zone."""
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(DAY_MICROS)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (seconds * 1_000_000).cast("bigint")
    )
