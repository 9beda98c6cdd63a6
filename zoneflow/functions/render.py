"""Rendering typed values as text, independent of the session time zone.

Used where a report shows offending values of any type in one text column,
and to render timestamps in a uniform layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import set_apart, text_to_timestamp

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _utc_parts(ts: Column) -> tuple[Column, Column, Column]:
    """(UTC date, seconds of the day, microseconds of the second) of a timestamp."""
    # whole-number division: doubles are too coarse for microseconds of late dates
    us = F.unix_micros(ts)
    in_day = F.pmod(us, F.lit(_MICROS_PER_DAY))
    date = F.date_from_unix_date(F.call_function("div", us - in_day, F.lit(_MICROS_PER_DAY)).cast("int"))
    seconds = F.call_function("div", in_day, F.lit(_MICROS_PER_SECOND))
    return date, seconds, F.pmod(in_day, F.lit(_MICROS_PER_SECOND))


def _clock(seconds: Column) -> Column:
    h = F.floor(seconds / 3600)
    m = F.floor((seconds - h * 3600) / 60)
    s = seconds - h * 3600 - m * 60
    return F.concat_ws(":", _two(h), _two(m), _two(s))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus fraction digits without trailing zeros."""
    date, seconds, micros = _utc_parts(ts)
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    base = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), _clock(seconds))
    return F.when(ts.isNotNull(), F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac)))


def month_first_text(ts: Column) -> Column:
    """``MM-dd-yyyy HH:mm:ss`` in UTC with the calendar year; fractions dropped."""
    date, seconds, _ = _utc_parts(ts)
    return F.when(ts.isNotNull(), F.concat(F.date_format(date, "MM-dd-yyyy"), F.lit(" "), _clock(seconds)))


def format_timestamp_text(text: Column) -> Column:
    """Parse landed timestamp text and render it month first; null if it does not parse."""
    return month_first_text(text_to_timestamp(text))


def double_text(d: Column) -> Column:
    """Shortest round-trip decimal with at least one fraction digit, never exponent form.

    Spark's double-to-string may give more digits than needed, which depends on the Java
    version. So the fewest digits are taken that read back as the same double, in
    the form ``1.25E7``, and expanded by moving the decimal point.
    """
    shorter = [F.format_string(f"%.{digits}E", d) for digits in range(17)]
    s = F.when(F.isnan(d) | (F.abs(d) == float("inf")) | (d == 0), d.cast("string")).otherwise(
        F.coalesce(*(F.when(text.cast("double") == d, text) for text in shorter), d.cast("string"))
    )
    return set_apart(s, _without_exponent)  # the search runs once, however often its result is used


def _without_exponent(s: Column) -> Column:
    """A number in the form ``1.25E7`` with its decimal point moved; other text unchanged."""
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, "[-.]", "")  # the mantissa has one digit before its point
    n = F.length(digits)
    int_pos = F.when(n > exp + 1, F.substring(digits, F.lit(1), exp + 1)).otherwise(F.rpad(digits, exp + 1, F.lit("0")))
    frac_pos = F.when(n > exp + 1, F.substring(digits, exp + 2, n)).otherwise(F.lit(""))
    frac_neg = F.concat(F.repeat(F.lit("0"), -exp - 1), digits)
    int_part = F.when(exp >= 0, int_pos).otherwise(F.lit("0"))
    frac = F.regexp_replace(F.when(exp >= 0, frac_pos).otherwise(frac_neg), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    expanded = F.concat(sign, int_part, F.lit("."), frac)
    return F.when(s.contains("E") & ~s.contains("Infinity"), expanded).otherwise(s)


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Any typed value as report text: integers in decimal, doubles by
    :func:`double_text`, timestamps by :func:`timestamp_text`, strings unchanged."""
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return set_apart(col.cast("double"), double_text)
    if isinstance(data_type, T.TimestampType):
        return timestamp_text(col)
    if isinstance(data_type, T.BinaryType):
        return F.hex(col)
    return col.cast("string")
