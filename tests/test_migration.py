"""After a migration a table is as if the new types had held from its first load."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import text_to_type
from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.operators.rules import BETWEEN, NOT_NULL, UNIQUE, Rule
from zoneflow.plans.pipeline import  TablePipeline
from zoneflow.sources.zones import Zones


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def spec(price: str | None, quantity: str) -> TableSpec:
    columns = [("id", "bigint", True), ("price", price, False), ("quantity", quantity, False)]
    return TableSpec("prices", tuple(ColumnSpec(name, k, "any", kind, key) for k, (name, kind, key) in enumerate(columns)))


RULES = [Rule("id", 1, NOT_NULL, "Completeness"), Rule("id", 2, UNIQUE, "Uniqueness"), Rule("quantity", 1, BETWEEN, "Validity", {"max_value": 1000})]
LANDED = [
    ("1", "0.10005", "5", 1), ("2", "3", "3000000000", 1), ("3", "1e-999999999", "7", 1), ("4", None, "2000", 1),
    # equal as doubles, different as decimals, and the other way round
    ("1", "0.10005", "5", 2), ("5", "900719925474099.3125", "1", 2), ("5", "900719925474099.3126", "1", 3), ("3", "0.00001", "7", 3),
]


@pytest.fixture
def loaded(spark, tmp_path):
    source = spark.createDataFrame(LANDED, "id string, price string, quantity string, load_id long")
    pipe = TablePipeline(Zones(spark, str(tmp_path)), spec("double", "int"), RULES)
    pipe.run_all(source, refresh_audit=False)
    return pipe, source


def test_exact_decimals_from_text(spark):
    good = ["1", " -2.00005 ", "2.00004999999999999999999999999999999999999999", "1e3", "+.5", "0e999999999", "-0.00005", "999999999999999.99994"]
    bad = ["", "x", "1e999999999", "1e15", "999999999999999.99995", "1,000", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "k int, text string")
    found = [r[0] for r in rows.orderBy("k").select(text_to_type(F.col("text"), T.DecimalType(19, 4))).collect()]
    want = [Decimal(0) if "e999" in t else Decimal(t.strip()).quantize(Decimal("0.0001"), ROUND_HALF_UP) for t in good]
    assert found == want + [None] * len(bad)
