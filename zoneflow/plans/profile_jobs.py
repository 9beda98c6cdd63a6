"""Profiling jobs over the landed tables and their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.casting import cast_to_schema
from zoneflow.operators import profile as P
from zoneflow.sources.catalog import SourceCatalog

INVOICE_LINES = "invoice_line_landing"
INGESTION_COLUMNS = ("load_id", "landed_at")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary column of every landed table: nulls, blanks, distinct texts, lengths."""
    cat = SourceCatalog(spark, root)
    parts = []
    for table in cat.tables():
        spec = cat.spec(table)
        prof = P.column_profile(cat.table(table), spec.column_names)
        parts.append(prof.select(F.lit(table).alias("table_name"), "*"))
    return _union(parts)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every invoice-line source column (within 5%)."""
    cat = SourceCatalog(spark, root)
    return P.approx_column_profile(cat.table(INVOICE_LINES), cat.spec(INVOICE_LINES).column_names)


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentiles of typed invoice-line quantities and prices."""
    cat = SourceCatalog(spark, root)
    spec = cat.spec(INVOICE_LINES)
    cols = ["Quantity", "UnitPrice"]
    typed = cast_to_schema(cat.table(INVOICE_LINES).select(*cols), {c: spec.types[c] for c in cols})
    return P.approx_quantiles(typed, cols)


def cast_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and typed column: landed texts that fail the cast, and blanks."""
    cat = SourceCatalog(spark, root)
    parts = []
    for table in cat.tables():
        spec = cat.spec(table)
        prof = P.cast_failure_profile(cat.table(table), spec.types)
        parts.append(prof.select(F.lit(table).alias("table_name"), "*"))
    return _union(parts)


def hot_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """The ten stock items referenced by the most invoice lines, with their share."""
    cat = SourceCatalog(spark, root)
    return P.top_groups(cat.table(INVOICE_LINES), "StockItemID", 10)


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Every mismatch between the landed tables, the dictionary and the type map."""
    cat = SourceCatalog(spark, root)
    resolved = cat.resolved
    tables = cat.tables()
    present = spark.createDataFrame(
        [(t, c) for t in tables for c in cat.table(t).columns if c not in INGESTION_COLUMNS],
        "table_name string, column_name string",
    )
    listed = resolved.select("table_name", "column_name")
    missing = listed.join(present, ["table_name", "column_name"], "left_anti").withColumn("issue", F.lit("missing_in_table"))
    extra = present.join(listed, ["table_name", "column_name"], "left_anti").withColumn("issue", F.lit("not_in_dictionary"))
    unmapped = resolved.where(F.col("spark_type").isNull()).select(
        "table_name", "column_name", F.lit("unmapped_type").alias("issue")
    )
    repeats = (
        resolved.where(F.col("ordinal").isNotNull())
        .groupBy("table_name", "ordinal")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("table_name", "ordinal", F.lit(True).alias("__repeated"))
    )
    bad = (
        resolved.join(repeats, ["table_name", "ordinal"], "left")
        .where(F.col("ordinal").isNull() | F.col("__repeated").isNotNull())
        .select("table_name", "column_name", F.lit("bad_ordinal").alias("issue"))
    )
    return missing.unionByName(extra).unionByName(unmapped).unionByName(bad).distinct()


# DuckDB reference SQL, used by the tests.
HOT_STOCK_ITEMS_SQL = """
WITH c AS (SELECT StockItemID, count(*) AS rows FROM invoice_line_landing GROUP BY StockItemID),
     t AS (SELECT count(*) AS n FROM invoice_line_landing)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, StockItemID ASC NULLS LAST) AS INTEGER) AS rank,
       StockItemID, CAST(rows AS BIGINT) AS rows, rows / n AS share
FROM c, t ORDER BY rank LIMIT 10
"""
