"""Checking text against a Python ``strftime`` format, on the JVM.

A value matches a format when ``datetime.strptime(value, format)`` would
accept it: the whole string parses and the date exists. Numeric directives are
translated into a Java regular expression with one group per field, using the
same alternatives Python's parser uses (so ``%m`` takes ``1``-``12`` with one
or two digits and ``%f`` one to six digits); the calendar check (February 30th
fails) is done with built-in date functions. Formats with directives outside
that set are checked by an Arrow-batched pandas UDF calling ``strptime``.
"""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits that each numeric field takes; the numbers are checked afterwards.
FIELD_DIGITS = {"Y": (4, 4), "y": (2, 2), "m": (1, 2), "d": (1, 2), "H": (1, 2), "M": (1, 2), "S": (1, 2), "f": (1, 6)}


class StrftimeFormat:
    """A compiled format: a Java regex and the position of each field in it."""

    def __init__(self, fmt: str):
        self.fmt = fmt
        self.fields: dict[str, int] = {}
        parts: list[str] = []
        group = 0
        self.supported = True
        i = 0
        while i < len(fmt):
            ch = fmt[i]
            if ch == "%" and i + 1 < len(fmt):
                d = fmt[i + 1]
                i += 2
                if d == "%":
                    parts.append("%")
                    continue
                if d not in FIELD_DIGITS or d in self.fields:
                    self.supported = False
                    break
                group += 1
                self.fields[d] = group
                parts.append("([0-9]{%d,%d})" % FIELD_DIGITS[d])
                continue
            if ch.isspace():
                # strptime lets a run of white space in the format match any run of it
                j = i
                while j < len(fmt) and fmt[j].isspace():
                    j += 1
                parts.append(r"\s+")
                i = j
                continue
            parts.append(re.escape(ch))
            i += 1
        self.regex = "^" + "".join(parts) + r"\z"

    def _group(self, value: Column, d: str, default: int) -> Column:
        if d not in self.fields:
            return F.lit(default)
        return F.trim(F.regexp_extract(value, self.regex, self.fields[d])).try_cast("int")

    def matches(self, value: Column) -> Column:
        """True when ``value`` parses in full; null for a null value."""
        if not self.supported:
            return _strptime_check()(F.lit(self.fmt), value)
        shaped = value.rlike(self.regex)
        if "Y" in self.fields:
            year = self._group(value, "Y", 1900)
        elif "y" in self.fields:
            yy = self._group(value, "y", 0)
            year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
        else:
            year = F.lit(1900)
        month = self._group(value, "m", 1)
        day = self._group(value, "d", 1)
        second = self._group(value, "S", 0)
        hour, minute = self._group(value, "H", 0), self._group(value, "M", 0)
        first = F.make_date(F.greatest(year, F.lit(1)), F.least(F.greatest(month, F.lit(1)), F.lit(12)), F.lit(1))
        month_days = F.dayofmonth(F.last_day(first))
        date_ok = (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= month_days)
        calendar_ok = date_ok & (hour <= 23) & (minute <= 59) & (second <= 59)
        return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(
            shaped & F.coalesce(F.when(shaped, calendar_ok), F.lit(False))
        )


def _strptime_check():
    # Built per use and self-contained, so executors need no copy of this package.
    def check(fmt: pd.Series, value: pd.Series) -> pd.Series:
        out = []
        for f, v in zip(fmt, value):
            if v is None:
                out.append(None)
                continue
            try:
                datetime.strptime(v, f)
                out.append(True)
            except ValueError:
                out.append(False)
        return pd.Series(out, dtype="boolean")

    return F.pandas_udf(check, "boolean")


def matches_strftime(value: Column, fmt: str) -> Column:
    return StrftimeFormat(fmt).matches(value)
