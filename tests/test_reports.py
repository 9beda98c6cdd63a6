"""Reports on silver against plain computations."""

import random

from pyspark.sql import functions as F

from zoneflow.operators.asof import join_as_of
from zoneflow.plans import history
from zoneflow.plans.load_jobs import INVOICE_LINES, STOCK_ITEMS, load_silver, silver_versions
from zoneflow.plans.report_jobs import build_sales_facts, outdated_silver_rows
from zoneflow.sources.zones import Zones


def test_rows_get_the_version_of_their_time(spark):
    pick = random.Random(1)
    versions = [(pick.choice([None, 1, 2, 3]), pick.choice([None, *range(10)]), load, f"v{load}") for load in range(40)]
    rows = [(n, pick.choice([None, 1, 2, 3, 4]), pick.choice([None, *range(-1, 12)])) for n in range(200)]
    found = join_as_of(
        spark.createDataFrame(rows, "n int, item int, at int"),
        spark.createDataFrame(versions, "item int, since int, load int, name string"),
        "item", at="at", since="since", order="load",
    )
    want = set()
    for n, item, at in rows:
        valid = [(s, load, name) for i, s, load, name in versions if None not in (i, s, item, at) and i == item and s <= at]
        want.add((n, item, at, max(valid)[2] if valid else None))
    assert found.count() == len(rows) and {tuple(r) for r in found.collect()} == want


def test_sales_facts_keep_every_line_and_its_time(spark, small):
    facts, lines = build_sales_facts(spark, small), load_silver(spark, small).select("InvoiceLineID", "StockItemID", "LastEditedWhen").collect()
    versions = {}
    for v in silver_versions(spark, small, STOCK_ITEMS).where(F.col("ValidFrom").isNotNull()).collect():
        versions.setdefault(v.StockItemID, []).append((v.ValidFrom, v.from_load, v.StockItemName, v.RecommendedRetailPrice))
    want = []
    for line in lines:
        held = versions.get(line.StockItemID, []) if line.LastEditedWhen else []
        valid = [v for v in held if v[0] <= line.LastEditedWhen]
        want.append((line.InvoiceLineID, *(max(valid, key=lambda v: v[:2])[2:] if valid else (None, None))))
    got = [(r.InvoiceLineID, r.StockItemName, r.RecommendedRetailPrice) for r in facts.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[1] for r in got)


def test_outdated_lines_are_found_with_one_check_of_the_loads(spark, tmp_path, monkeypatch):
    """Made-up lines: 1 is out of date, 2 passed again, 3 never reached silver, 4 was always fine, 5 came back in two texts."""
    lines = [("1", "5", 1), ("1", "0", 2), ("2", "0", 1), ("2", "7", 2), ("3", "0", 2), ("4", "1", 1), ("4", "1", 1), (None, "0", 2), ("x", "0", 2),
             ("5", "1", 1), ("5", "1", 2), ("05", "1", 2)]
    rules = [("InvoiceLineID", 1, "check_values_to_not_be_null", "{}"), ("InvoiceLineID", 2, "check_values_to_be_unique", "{}"),
             ("Quantity", 1, "check_values_to_be_greater_than", '{"min_value": 0}')]
    tables = {
        INVOICE_LINES: (lines, "InvoiceLineID string, Quantity string, load_id long"),
        "data_dictionary": ([(INVOICE_LINES, "InvoiceLineID", "1", "bigint", "X"), (INVOICE_LINES, "Quantity", "2", "int", None)],
                            "TableName string, ColumnName string, ColumnOrdinal string, ColumnDataType string, ColumnPK string"),
        "type_map": ([("bigint", "bigint"), ("int", "int")], "source_type string, spark_type string"),
        "rule_catalog": ([(INVOICE_LINES, column, seq, name, "Validity", info) for column, seq, name, info in rules],
                         "suite_name string, column_name string, rule_seq int, rule_name string, rule_dimension string, add_info string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    checks, check = [], history.flag_violations
    monkeypatch.setattr(history, "flag_violations", lambda *args, **named: checks.append(1) or check(*args, **named))
    written, overwrite = [], Zones.overwrite
    monkeypatch.setattr(Zones, "overwrite", lambda *args: written.append(overwrite(*args)))
    found = {tuple(r) for r in outdated_silver_rows(spark, str(tmp_path)).withColumn("failed_rules", F.array_join("failed_rules", ",")).collect()}
    assert found == {(1, 2, 1, "Quantity:1"), (3, 2, None, "Quantity:1"), (5, 2, 1, "InvoiceLineID:2")}
    assert len(checks) == 1
    assert written == [6]  # all rows of lines 1, 3 and 5, and no others
