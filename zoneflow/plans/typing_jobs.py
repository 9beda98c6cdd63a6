"""Jobs over the landing zone: dictionary, typing, fingerprints and dedup.

Each job takes a Spark session and the folder holding the source tables and
returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.fingerprint import (
    FINGERPRINT,
    LEGACY_FINGERPRINT,
    fingerprint_expr,
    legacy_fingerprint_expr,
)
from zoneflow.functions.casting import cast_to_schema as cast_columns
from zoneflow.functions.render import format_timestamp_text
from zoneflow.operators.conform import fill_null_defaults as fill_defaults
from zoneflow.operators.dedup import dedup_by_fingerprint as content_dedup
from zoneflow.operators.dedup import latest_per_key
from zoneflow.operators.dictionary import project_dictionary as keep_dictionary_columns
from zoneflow.operators.dictionary import resolve_dictionary as resolve
from zoneflow.plans.duckdb_text import double_cast, int_cast, timestamp_cast
from zoneflow.plans.history import LOAD, dedup_landing
from zoneflow.sources.catalog import SourceCatalog

INVOICE_LINES = "invoice_line_landing"
STOCK_ITEMS = "stock_item_landing"
STOCK_LEVELS = "stock_level_landing"
DELIVERY_LOG = "delivery_log_landing"


def resolve_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The whole dictionary resolved against the type map, one row per column."""
    cat = SourceCatalog(spark, root)
    return resolve(cat.dictionary, cat.type_map)


def project_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Stock items reduced to their dictionary columns in ordinal order."""
    cat = SourceCatalog(spark, root)
    return keep_dictionary_columns(cat.table(STOCK_ITEMS), cat.spec(STOCK_ITEMS))


def cast_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with every dictionary column cast to its mapped type."""
    cat = SourceCatalog(spark, root)
    spec = cat.spec(INVOICE_LINES)
    return cast_columns(cat.table(INVOICE_LINES), spec.types).select(*spec.column_names, LOAD, "landed_at")


def fill_null_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice lines with numeric nulls as 0 and string nulls as ``""``."""
    return fill_defaults(cast_to_schema(spark, root))


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Delivery log rows with the unambiguous and the legacy fingerprints."""
    cat = SourceCatalog(spark, root)
    df = cat.table(DELIVERY_LOG)
    spec = cat.spec(DELIVERY_LOG)
    content = [(c, df.schema[c].dataType) for c in spec.column_names]
    return df.withColumns({FINGERPRINT: fingerprint_expr(content), LEGACY_FINGERPRINT: legacy_fingerprint_expr(content)})


def format_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines' edit times rendered month first, null where unparseable."""
    df = SourceCatalog(spark, root).table(INVOICE_LINES)
    return df.select("InvoiceLineID", LOAD, "LastEditedWhen", format_timestamp_text(F.col("LastEditedWhen")).alias("edited_text"))


def _latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    cat = SourceCatalog(spark, root)
    spec = cat.spec(table)
    df = cat.table(table)
    return latest_per_key(df, spec.keys, version=LOAD).select(*df.columns)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each invoice line key (raw text)."""
    return _latest(spark, root, INVOICE_LINES)


def dedup_by_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each (stock item, warehouse) pair."""
    return _latest(spark, root, STOCK_LEVELS)


def dedup_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """One delivery-log row per distinct content, with its first load."""
    cat = SourceCatalog(spark, root)
    spec = cat.spec(DELIVERY_LOG)
    return content_dedup(cat.table(DELIVERY_LOG), spec.column_names, first_of=LOAD)


def deduplicate_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing to temp for every load of invoice lines: one row per raw key per load."""
    cat = SourceCatalog(spark, root)
    df = cat.table(INVOICE_LINES)
    return dedup_landing(df, cat.spec(INVOICE_LINES)).select(*df.columns)


def enforce_schema_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Temp to bronze for every load of invoice lines: filled, typed, stamped."""
    cat = SourceCatalog(spark, root)
    h = cat.history(INVOICE_LINES)
    return h.bronze.select(*h.spec.column_names, LOAD, "landed_at", "batchID")


# DuckDB reference SQL, used by the tests.
RESOLVE_DICTIONARY_SQL = """
SELECT d.TableName AS table_name, d.ColumnName AS column_name,
       CASE WHEN regexp_full_match(trim(d.ColumnOrdinal), '[+-]?[0-9]+') THEN TRY_CAST(trim(d.ColumnOrdinal) AS INTEGER) END AS ordinal,
       d.ColumnDataType AS source_type, m.spark_type, coalesce(d.ColumnPK = 'X', false) AS is_key
FROM data_dictionary d LEFT JOIN type_map m ON d.ColumnDataType = m.source_type
"""

LATEST_INVOICE_LINE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceLineID ORDER BY load_id DESC,
    InvoiceID NULLS FIRST, StockItemID NULLS FIRST, Description NULLS FIRST, PackageTypeID NULLS FIRST,
    Quantity NULLS FIRST, UnitPrice NULLS FIRST, TaxRate NULLS FIRST, TaxAmount NULLS FIRST,
    LineProfit NULLS FIRST, ExtendedPrice NULLS FIRST, LastEditedBy NULLS FIRST, LastEditedWhen NULLS FIRST,
    landed_at NULLS FIRST) AS rn
  FROM invoice_line_landing
) WHERE rn = 1
"""

LATEST_STOCK_LEVEL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY StockItemID, WarehouseCode ORDER BY load_id DESC,
    QuantityOnHand NULLS FIRST, BinLocation NULLS FIRST, LastStocktakeQuantity NULLS FIRST,
    LastCostPrice NULLS FIRST, ReorderLevel NULLS FIRST, TargetStockLevel NULLS FIRST,
    LastEditedWhen NULLS FIRST, landed_at NULLS FIRST) AS rn
  FROM stock_level_landing
) WHERE rn = 1
"""

DELIVERY_FINGERPRINT_SQL = """
SELECT *, sha256(
         CASE WHEN InvoiceID IS NULL THEN 'n' ELSE 'v' || length(InvoiceID) || ':' || InvoiceID END ||
         CASE WHEN EventTime IS NULL THEN 'n' ELSE 'v' || length(EventTime) || ':' || EventTime END ||
         CASE WHEN EventKind IS NULL THEN 'n' ELSE 'v' || length(EventKind) || ':' || EventKind END ||
         CASE WHEN DriverRef IS NULL THEN 'n' ELSE 'v' || length(DriverRef) || ':' || DriverRef END ||
         CASE WHEN Comment IS NULL THEN 'n' ELSE 'v' || length(Comment) || ':' || Comment END) AS row_sha2,
       sha256(concat_ws('||', InvoiceID, EventTime, EventKind, DriverRef, Comment)) AS row_sha2_legacy
FROM delivery_log_landing
"""

FIRST_DELIVERY_CONTENT_SQL = """
SELECT InvoiceID, EventTime, EventKind, DriverRef, Comment,
       sha256(
         CASE WHEN InvoiceID IS NULL THEN 'n' ELSE 'v' || length(InvoiceID) || ':' || InvoiceID END ||
         CASE WHEN EventTime IS NULL THEN 'n' ELSE 'v' || length(EventTime) || ':' || EventTime END ||
         CASE WHEN EventKind IS NULL THEN 'n' ELSE 'v' || length(EventKind) || ':' || EventKind END ||
         CASE WHEN DriverRef IS NULL THEN 'n' ELSE 'v' || length(DriverRef) || ':' || DriverRef END ||
         CASE WHEN Comment IS NULL THEN 'n' ELSE 'v' || length(Comment) || ':' || Comment END) AS row_sha2,
       min(load_id) AS load_id
FROM delivery_log_landing
GROUP BY InvoiceID, EventTime, EventKind, DriverRef, Comment
"""


def _typed_invoice_select(fill_defaults: bool) -> str:
    cols = []
    for c, t in (
        ("InvoiceLineID", "BIGINT"), ("InvoiceID", "BIGINT"), ("StockItemID", "BIGINT"), ("Description", "VARCHAR"),
        ("PackageTypeID", "INTEGER"), ("Quantity", "INTEGER"), ("UnitPrice", "DOUBLE"), ("TaxRate", "DOUBLE"),
        ("TaxAmount", "DOUBLE"), ("LineProfit", "DOUBLE"), ("ExtendedPrice", "DOUBLE"), ("LastEditedBy", "INTEGER"),
        ("LastEditedWhen", "TIMESTAMP"),
    ):
        if t == "VARCHAR":
            expr = f"coalesce({c}, '')" if fill_defaults else c
        elif t == "DOUBLE":
            expr = f"coalesce({double_cast(c)}, 0.0)" if fill_defaults else double_cast(c)
        elif t == "TIMESTAMP":
            expr = timestamp_cast(c)
        else:
            expr = f"coalesce({int_cast(c, t)}, 0)" if fill_defaults else int_cast(c, t)
        cols.append(f"{expr} AS {c}")
    return "SELECT " + ", ".join(cols) + ", load_id, landed_at FROM invoice_line_landing"


TYPED_LANDING_SQL = _typed_invoice_select(False)
TYPED_DEFAULTED_LANDING_SQL = _typed_invoice_select(True)

MONTH_FIRST_EDIT_TIME_SQL = """
SELECT InvoiceLineID, load_id, LastEditedWhen,
       strftime(CASE WHEN regexp_full_match(LastEditedWhen,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                THEN TRY_CAST(LastEditedWhen AS TIMESTAMP) END, '%m-%d-%Y %H:%M:%S') AS edited_text
FROM invoice_line_landing
"""
