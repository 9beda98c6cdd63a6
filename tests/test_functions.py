"""Typing, fingerprints, rendering and strftime checks on small built rows."""

import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import cast_to_schema, text_to_type
from zoneflow.functions.fingerprint import row_fingerprint
from zoneflow.functions.render import double_text, format_timestamp_text, timestamp_text
from zoneflow.functions.strftime import matches_strftime


def _one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_text_to_int_truncates_and_rejects(spark):
    values = ["12", "12.7", "", "x", "3000000000", "0042", " 42 ", "-12.7", "1e3", "1,000", None, "12.0", "\t7\n"]
    df = _one_col(spark, values).select(text_to_type(F.col("v"), T.IntegerType()).alias("i"))
    got = [r.i for r in df.collect()]
    assert got == [12, 12, None, None, None, 42, 42, -12, 1000, None, None, 12, 7]


def test_text_to_bigint_range(spark):
    values = ["9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    df = _one_col(spark, values).select(text_to_type(F.col("v"), T.LongType()).alias("l"))
    assert [r.l for r in df.collect()] == [9223372036854775807, None, -9223372036854775808]


def test_text_to_double(spark):
    values = ["123.45", "-1.00", "1e3", "free", "", "NaN", "Infinity", " 15.000 "]
    df = _one_col(spark, values).select(text_to_type(F.col("v"), T.DoubleType()).alias("d"))
    assert [r.d for r in df.collect()] == [123.45, -1.0, 1000.0, None, None, None, None, 15.0]


def test_text_to_timestamp_is_utc_and_strict(spark):
    values = [
        "2025-01-03 14:22:10.123456",
        "2025-01-03 14:22:10",
        "2025-02-30 00:00:00",
        "03/01/2025 14:22",
        "2025-1-3 14:22:10",
        "2025-01-03T14:22:10",
        "2025-01-03 14:22:10.1234567",
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _one_col(spark, values).select(F.unix_micros(text_to_type(F.col("v"), T.TimestampType())).alias("us"))
        got = [r.us for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1735914130123456, 1735914130000000, None, None, None, None, None]


def test_cast_to_schema_keeps_other_columns_and_rejects_missing(spark):
    df = spark.createDataFrame([("1", "a", 5)], "a string, b string, c int")
    out = cast_to_schema(df, {"a": T.IntegerType()})
    assert out.columns == ["a", "b", "c"] and out.schema["a"].dataType == T.IntegerType()
    try:
        cast_to_schema(df, {"zz": T.IntegerType()})
    except ValueError as err:
        assert "zz" in str(err)
    else:
        raise AssertionError("missing column accepted")


def test_fingerprint_is_unambiguous_and_legacy_collides(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x string, y string")
    exact = row_fingerprint(df, ["x", "y"]).select("row_sha2").distinct().count()
    legacy = row_fingerprint(df, ["x", "y"], exact=False).select("row_sha2").distinct().count()
    assert (exact, legacy) == (2, 1)


def test_fingerprint_formula(spark):
    import hashlib

    df = spark.createDataFrame([("é", None, "")], "x string, y string, z string")
    got = row_fingerprint(df, ["x", "y", "z"]).first().row_sha2
    assert got == hashlib.sha256("v1:énv0:".encode()).hexdigest()


@settings(max_examples=12, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=20))
def test_double_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double").select(double_text(F.col("d")).alias("t"))
    for v, r in zip(values, df.collect()):
        assert "E" not in r.t and "e" not in r.t and "." in r.t
        assert float(r.t) == v or (v == 0 and float(r.t) == 0)


def test_timestamp_rendering(spark):
    df = spark.createDataFrame(
        [("2024-12-30 23:59:59.120000",), ("2025-01-03 14:22:10",), ("bad",), (None,)], "v string"
    ).select(
        timestamp_text(text_to_type(F.col("v"), T.TimestampType())).alias("iso"),
        format_timestamp_text(F.col("v")).alias("us"),
    )
    rows = [(r.iso, r.us) for r in df.collect()]
    assert rows == [
        ("2024-12-30 23:59:59.12", "12-30-2024 23:59:59"),
        ("2025-01-03 14:22:10", "01-03-2025 14:22:10"),
        (None, None),
        (None, None),
    ]


FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def _strptime_ok(value, fmt):
    try:
        datetime.strptime(value, fmt)
        return True
    except ValueError:
        return False


def test_strftime_fixture_cases(spark):
    values = ["2024-01-05", "2024-1-5", "2024-02-30", "2024-01-05x", "2024-02-29", "2023-02-29"]
    df = _one_col(spark, values).select(matches_strftime(F.col("v"), "%Y-%m-%d").alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True, False, False, True, False]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 1, 1)).map(lambda d: d.strftime(FORMAT)),
            st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,7}\Z"),
            st.text(alphabet="0123456789-:. /", max_size=30),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_strftime_agrees_with_python(spark, values):
    df = _one_col(spark, values).select(matches_strftime(F.col("v"), FORMAT).alias("ok"))
    got = [r.ok for r in df.collect()]
    assert got == [_strptime_ok(v, FORMAT) for v in values]


def test_strftime_unsupported_directive_falls_back(spark):
    values = ["Mon 2024", "Xyz 2024", None]
    df = _one_col(spark, values).select(matches_strftime(F.col("v"), "%a %Y").alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, None]


def test_nan_double_renders(spark):
    df = spark.createDataFrame([(math.nan,), (1e7,), (-1.5e-7,), (123.45,)], "d double")
    assert [r.t for r in df.select(double_text(F.col("d")).alias("t")).collect()] == [
        "NaN", "10000000.0", "-0.00000015", "123.45",
    ]
