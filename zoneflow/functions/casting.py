"""Typing landed text.

Landed source columns are text exactly as delivered. These expressions turn
that text into the type the data dictionary declares without ever raising:
text that does not parse becomes null. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.

Rules:

* integers (``int``, ``bigint``): after trimming surrounding ASCII white space
  the text must be a decimal number (sign, digits, optional fraction, optional
  exponent). The value is truncated toward zero (``"12.7"`` -> 12,
  ``"0042"`` -> 42) and is null when out of the type's range.
* ``double``: the same syntax, read as the nearest double.
* ``decimal(p,s)``: the same syntax; further fraction digits are rounded, halves
  away from zero, and numbers that do not fit give null.
* ``timestamp``: exactly ``yyyy-MM-dd HH:mm:ss`` with up to six fraction
  digits, read as UTC whatever the session time zone; impossible dates give
  null.
* ``date``: exactly ``yyyy-MM-dd``.
* ``string``: unchanged. ``binary``: the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space trimmed around numbers: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = " \t\n\x0b\x0c\r"

# A decimal number: sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The only accepted timestamp layout.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trim_ascii(col: Column) -> Column:
    """Remove surrounding ASCII white space (not other Unicode spaces)."""
    return F.btrim(col, F.lit(_ASCII_SPACE))


def _number_text(col: Column) -> Column:
    """The trimmed text when it is a decimal number, else null."""
    t = trim_ascii(col)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def set_apart(value: Column, expression: Callable[[Column], Column]) -> Column:
    """``expression(value)``, kept out of generated code.

    For long expressions that few rows need: Spark stops compiling a projection that
    grows too large, and runs all of it slowly.
    """
    return F.get(F.transform(F.array(value), expression), 0)


#: The parts of a number with an exponent: sign, digits before and after the point, exponent.
_EXPONENT_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z"
_FAR = 100_000  # exponents beyond this are taken as this


def _whole_digits(num: Column) -> Column:
    """The digits before the point once the exponent has moved it."""
    sign, before, after, exponent = (F.regexp_extract(num, _EXPONENT_PARTS, k) for k in range(1, 5))
    power = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -_FAR).otherwise(_FAR))
    count = F.length(before) + F.greatest(F.least(power, F.lit(_FAR)), F.lit(-_FAR))
    # leading zeros say nothing, and no type holds more digits than these
    digits = F.regexp_replace(F.concat(before, after), "^0+", "")
    count = count - (F.length(before) + F.length(after) - F.length(digits))
    whole = F.rpad(F.substring(digits, F.lit(1), F.greatest(count, F.lit(0))), F.least(count, F.lit(39)), F.lit("0"))
    return F.when((count <= 0) | (digits == ""), F.lit("0")).when(count <= 38, F.concat(sign, whole))


#: Whole numbers that any 64-bit type holds: what nearly all texts are.
_SHORT_WHOLE = r"^[+-]?[0-9]{1,18}\z"


def _unusual_integral(text: Column) -> Column:
    """The whole part of text that has a fraction, an exponent or many digits."""
    num = _number_text(text)
    # a long fraction would be rounded by the decimal, so it is cut from the text
    plain = F.regexp_replace(num, r"\.[0-9]*", ".0")
    whole = F.when(num.contains("e") | num.contains("E"), set_apart(num, _whole_digits)).otherwise(plain)
    return whole.try_cast("decimal(38,0)")


def text_to_integral(col: Column, target: str) -> Column:
    """Text to ``int``/``bigint``: truncate toward zero, null on overflow or junk."""
    text = trim_ascii(col)
    return F.when(text.rlike(_SHORT_WHOLE), text.try_cast(target)).when(text != "", set_apart(text, _unusual_integral).try_cast(target))


def text_to_double(col: Column) -> Column:
    return _number_text(col).try_cast("double")


def text_to_decimal(col: Column, target: T.DecimalType) -> Column:
    num = _number_text(col)
    # zero in every decimal type; with its exponent it could take very long to round
    tiny = F.abs(num.try_cast("double")) < 1e-40
    return F.when(tiny, F.lit("0")).otherwise(num).try_cast(target)


def text_to_timestamp(col: Column) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss[.ffffff]`` to a UTC timestamp."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), F.concat(col, F.lit("Z")).try_cast("timestamp"))


def text_to_date(col: Column) -> Column:
    return F.when(col.rlike(DATE_PATTERN), col.try_cast("date"))


def text_to_type(col: Column, data_type: T.DataType) -> Column:
    """Type one landed text column; never raises."""
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return text_to_integral(col, data_type.simpleString())
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return text_to_double(col).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return text_to_decimal(col, data_type)
    if isinstance(data_type, T.TimestampType):
        return text_to_timestamp(col)
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))
    if isinstance(data_type, T.DateType):
        return text_to_date(col)
    if isinstance(data_type, T.BinaryType):
        return F.encode(col, "UTF-8")
    if isinstance(data_type, T.BooleanType):
        return trim_ascii(col).try_cast("boolean")
    return col.try_cast(data_type)


@cache
def parse_type(ddl: str) -> T.DataType:
    """Parse a Spark DDL type name such as ``bigint`` or ``decimal(10,2)``."""
    return T._parse_datatype_string(ddl)


def typed_columns(types: Mapping[str, T.DataType]) -> dict[str, Column]:
    """The expression that types each landed column."""
    return {c: text_to_type(F.col(c), t).alias(c) for c, t in types.items()}


def cast_to_schema(df: DataFrame, schema: T.StructType | dict[str, T.DataType], typed: Mapping[str, Column] | None = None) -> DataFrame:
    """Cast each declared column in place, in one projection.

    Columns not in ``schema`` are kept unchanged and in place; a declared
    column missing from ``df`` is an error. ``typed`` are the schema's :func:`typed_columns`
    if the caller has them already.
    """
    types = {f.name: f.dataType for f in schema.fields} if isinstance(schema, T.StructType) else dict(schema)
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the table: {missing}")
    return df.withColumns(dict(typed or typed_columns(types)))
