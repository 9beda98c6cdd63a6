"""Failures must neither lose rows nor hide; odd values must be typed exactly."""

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zoneflow.functions.casting import text_to_integral, text_to_timestamp
from zoneflow.functions.render import double_text, format_timestamp_text
from zoneflow.functions.strftime import matches_strftime
from zoneflow.operators.audit import task_audit
from zoneflow.operators.profile import approx_column_profile
from zoneflow.operators.rules import rules_from_rows
from zoneflow.sources.jdbc import read_csv
from zoneflow.sources.landing import find_connection
from zoneflow.sources.zones import Zones, scratch_folder


def test_failed_rewrite_leaves_the_table(spark):
    zones = Zones(spark, scratch_folder(spark, "safety"))
    table = zones.published("silver", "t")
    broken = spark.range(4).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("lost")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.publish(broken)
    assert not zones.exists("silver", "t")
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.publish(broken)
    assert zones.read("silver", "t").count() == 2
    for _ in range(3):  # a plan may read the table that it rewrites
        table.publish(zones.read("silver", "t").union(spark.range(1)))
    assert zones.read("silver", "t").count() == 5


def test_exact_values(spark):
    one = lambda value, f: spark.createDataFrame([(value,)], "v string").select(f(F.col("v"))).first()[0]
    integral = lambda c: text_to_integral(c, "int")
    assert one("12.9999999999999999999", integral) == 12 and one("-.5", integral) == 0 and one("1.25e1", integral) == 12
    for text, value in {
        "1.9999999999999999999e0": 1, "0.99999999999999999999E0": 0, "-1.99999999999999999999e+1": -19, "12345e-3": 12, "1e-99999999999": 0,
        "0e99999999999": 0, "000.00012e5": 12, "2147483647.9e0": 2147483647, "2147483648e0": None, "1e99999999999": None, "1.5e9": 1500000000,
    }.items():
        assert one(text, integral) == value, text
    assert one("2025-01-03 14:22:10\n", text_to_timestamp) is None
    assert one("9999-12-31 23:59:59.999999", format_timestamp_text) == "12-31-9999 23:59:59"
    assert one("1969-12-31 23:59:59.5", format_timestamp_text) == "12-31-1969 23:59:59"
    fits = lambda c: matches_strftime(c, "%Y-%m-%d %H:%M:%S.%f")
    assert one("2024-02-29 23:59:59.5", fits) is True
    for bad in ("2024-02-29 23:59:59.5\n", "2023-02-29 00:00:00.0", "2024-13-01 00:00:00.0", "2024-01-01 24:00:00.0", "2024-00-01 00:00:00.0"):
        assert one(bad, fits) is False
    texts = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert approx_column_profile(texts, ["v"]).first()["approx_distinct"] == 3


def test_doubles_have_their_shortest_text(spark):
    pick = random.Random(4)
    values = [2e23, 1e23, 5e-324, 1.7976931348623157e308, 2.2250738585072014e-308, 0.1, -12.5, 1e7, 9007199254740993.0, 2.0**-1074 * 3, 0.0]
    values += [struct.unpack("d", struct.pack("Q", pick.getrandbits(64)))[0] for _ in range(3000)] + [round(pick.uniform(-1e6, 1e6), 2) for _ in range(1000)]
    values = [v for v in values if math.isfinite(v)]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    plain = lambda v: (t if "." in (t := format(Decimal(repr(v)), "f")) else t + ".0")
    assert texts == [plain(v) for v in values]


def test_connections_of_one_name_are_told_apart():
    both = [{"connname": "shop", "conntype": kind} for kind in ("mongodb", "mssql")]
    assert find_connection(both, "shop", "mssql") is both[1]
    with pytest.raises(KeyError):
        find_connection(both, "shop", "csv")


def test_quoted_line_break_stays_in_its_record(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"two\nlines"\n2,x\n3,y\n')
    assert read_csv(spark, str(tmp_path / "x.csv"), "a int, b string").count() == 3


def test_rule_that_cannot_be_evaluated_is_an_error():
    row = {"column_name": "c", "rule_seq": 1, "rule_dimension": "Validity", "add_info": None}
    with pytest.raises(ValueError, match="lacks"):
        rules_from_rows([{**row, "rule_name": "check_values_to_match_regex"}])
    assert rules_from_rows([{**row, "rule_name": "check_values_to_match_strftime_format"}])[0].params["format"]
