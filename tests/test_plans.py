"""Physical plans: pruning reaches the scan and a rule suite costs one scan."""

import tempfile

from pyspark.sql import functions as F

from zoneflow.operators.rules import Rule, flag_violations
from zoneflow.plans import load_jobs, quality_jobs
from zoneflow.sources.zones import Zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_rule_reads_one_column(spark, small):
    plan = _plan(quality_jobs.rule_in_set(spark, small))
    assert "ReadSchema: struct<TaxRate:string>" in plan or "struct<TaxRate:string>" in plan


def test_batch_read_prunes_partitions(spark):
    zones = Zones(spark, tempfile.mkdtemp(prefix="zones-"))
    df = spark.range(100).select(F.col("id"), (F.col("id") % 4).cast("string").alias("batchID"))
    for b in ("0", "1", "2", "3"):
        zones.replace_batch(df.where(F.col("batchID") == b), "bronze", "t", b)
    schema = df.schema
    batch = zones.read_batch("bronze", "t", schema, "2")
    assert batch.count() == 25
    plan = _plan(batch)
    assert "PartitionFilters: [isnotnull(batchID" in plan and "= 2)" in plan


def test_adding_a_row_local_rule_adds_no_scan(spark, small):
    df = spark.read.parquet(f"{small}/invoice_line_landing.parquet").withColumn("batchID", F.col("load_id").cast("string"))
    base = [Rule("InvoiceLineID", 1, "check_values_to_be_unique", "Uniqueness")]
    more = base + [
        Rule("Description", 1, "check_values_to_not_match_regex", "Validity", {"regex": "[<>]"}),
        Rule("StockItemID", 1, "check_values_to_not_be_null", "Completeness"),
    ]
    scans = [_plan(flag_violations(df, suite, ["batchID"])).count("FileScan") for suite in (base, more)]
    assert scans[0] == scans[1]


def test_references_are_compared_without_working_out_a_table_again(spark, small):
    found = load_jobs.orphaned_references(spark, small)
    plan = _plan(found)
    assert "Window" not in plan and "Join" not in plan
    lines, items = (load_jobs.silver_of(spark, small, table) for table in (load_jobs.INVOICE_LINES, load_jobs.STOCK_ITEMS))
    want = lines.join(items, "StockItemID", "left_anti").where("StockItemID IS NOT NULL").groupBy("StockItemID").count()
    got = found.where((F.col("table_name") == load_jobs.INVOICE_LINES) & (F.col("column_name") == "StockItemID"))
    assert {tuple(r) for r in got.select("value", "rows").collect()} == {tuple(r) for r in want.collect()}
