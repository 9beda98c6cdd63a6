"""Reports on top of silver: what it shows out of date, and sales with the facts of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.operators.asof import join_as_of
from zoneflow.operators.conform import BATCH
from zoneflow.operators.rules import flag_column, flag_names
from zoneflow.plans.history import LOAD
from zoneflow.plans.load_jobs import (
    COLORS,
    INVOICE_LINES,
    INVOICE_REPLAY_CTE,
    STOCK_ITEMS,
    SUPPLIERS,
    load_silver,
    silver_of,
    silver_versions,
)
from zoneflow.plans.silver import having_keys
from zoneflow.sources.catalog import SourceCatalog
from zoneflow.sources.zones import Zones, scratch_folder


def outdated_silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines whose newest landed version is in quarantine, with the load that silver shows instead, if any.

    ``failed_rules`` names the rules that keep the newest version back.
    """
    h = SourceCatalog(spark, root).history(INVOICE_LINES)
    key = h.spec.keys[0]
    # every load is checked once, and only lines whose newest load brought no clean row are kept;
    # their newest versions and silver are both read from the result
    of_line = Window.partitionBy(key)
    loads = {"__newest": F.max(LOAD).over(of_line), "__clean": F.max(F.when(~h.quarantined, F.col(LOAD))).over(of_line)}
    held_back = h.flagged_by_key.where(F.col(key).isNotNull()).withColumns(loads).where("__clean IS NULL OR __clean < __newest")
    flagged = held_back.select(*h.spec.column_names, LOAD, BATCH, *flag_names(h.rules))
    checked = Zones(spark, scratch_folder(spark, "checked-lines"))
    checked.overwrite(flagged, "checked", INVOICE_LINES)
    h.flagged = h.flagged_by_key = checked.read("checked", INVOICE_LINES, flagged.schema)
    failed = F.array_compact(F.array(*(F.when(F.col(flag_column(i)), F.lit(r.rule_id)) for i, r in enumerate(h.rules) if r.row_level)))
    rows = h.flagged.select(key, LOAD, failed.alias("failed"))
    per_load = rows.groupBy(key, LOAD).agg(
        F.bool_and(F.size("failed") > 0).alias("all_failed"), F.array_distinct(F.flatten(F.collect_set("failed"))).alias("failed")
    )
    newest = per_load.groupBy(key).agg(F.max(F.struct(LOAD, "all_failed", "failed")).alias("newest")).where("newest.all_failed").checkpoint()
    if h.replayable:
        h.clean = having_keys(h.clean, newest.select(key))  # a key's rows in silver follow from its own versions
        silver = h.silver()
    else:
        silver = load_silver(spark, root)
    shown = silver.select(F.col(key).alias("__key"), F.col(BATCH).cast("long").alias("silver_load"))
    return newest.join(shown, F.col(key) == F.col("__key"), "left").select(
        key, F.col(f"newest.{LOAD}").alias("newest_load"), "silver_load", F.array_sort("newest.failed").alias("failed_rules")
    )


def sales_facts(lines: DataFrame, items: DataFrame, suppliers: DataFrame, colors: DataFrame) -> DataFrame:
    """Invoice lines with their stock item as it was at the time of the line, its supplier and its color.

    ``items`` are all versions of the stock items with the load that brought each (``from_load``).
    Names are looked up per version, of which there are far fewer than lines.
    """
    of = lambda df, key, name: df.select(F.col(key).alias(f"__{key}"), name)
    named = items.join(of(suppliers, "SupplierID", "SupplierName"), F.col("SupplierID") == F.col("__SupplierID"), "left")
    named = named.join(of(colors, "ColorID", "ColorName"), F.col("ColorID") == F.col("__ColorID"), "left")
    versions = named.select("StockItemID", "ValidFrom", "from_load", "StockItemName", "RecommendedRetailPrice", "SupplierName", "ColorName")
    facts = lines.select("InvoiceLineID", "InvoiceID", "StockItemID", "LastEditedWhen", "Quantity", "ExtendedPrice", "LineProfit")
    return join_as_of(facts, versions, "StockItemID", at="LastEditedWhen", since="ValidFrom", order="from_load")


def build_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the reporting table of invoice lines and return it."""
    facts = sales_facts(
        load_silver(spark, root),
        silver_versions(spark, root, STOCK_ITEMS),
        silver_of(spark, root, SUPPLIERS),
        silver_of(spark, root, COLORS),
    )
    table = Zones(spark, scratch_folder(spark, "reports")).published("report", "sales_facts")
    table.publish(facts)
    return table.read(facts.schema)


# DuckDB reference SQL, used by the tests: the invoice-line suite's row-level rules by name.
_NAMED_VIOLATIONS = (
    ("Description:1", "regexp_matches(Description, '[<>]')"),
    ("Description:2", "length(Description) < 1 OR length(Description) > 200"),
    ("InvoiceLineID:2", "count(*) OVER (PARTITION BY load_id, InvoiceLineID) > 1"),
    ("Quantity:1", "Quantity <= 0"),
    ("Quantity:2", "Quantity > 1000"),
    ("StockItemID:1", "StockItemID IS NULL"),
    ("TaxRate:1", "TaxRate NOT IN (10, 15)"),
    ("TaxRate:2", "TaxRate >= 20"),
    ("UnitPrice:1", "UnitPrice < 0"),
)

OUTDATED_SILVER_SQL = INVOICE_REPLAY_CTE + f""",
failing AS (
  SELECT InvoiceLineID, load_id, quarantined,
         list_filter([{", ".join(f"CASE WHEN {c} THEN '{name}' END" for name, c in _NAMED_VIOLATIONS)}], lambda x: x IS NOT NULL) AS failed
  FROM flagged WHERE InvoiceLineID IS NOT NULL
),
newest AS (
  SELECT InvoiceLineID, load_id AS newest_load, list_sort(list_distinct(flatten(list(failed)))) AS failed_rules
  FROM failing f
  WHERE load_id = (SELECT max(load_id) FROM failing g WHERE g.InvoiceLineID = f.InvoiceLineID)
  GROUP BY InvoiceLineID, load_id HAVING bool_and(quarantined)
),
shown AS (SELECT InvoiceLineID, max(load_id) FILTER (WHERE staged) AS silver_load FROM replayed GROUP BY InvoiceLineID)
SELECT InvoiceLineID, newest_load, silver_load, failed_rules FROM newest LEFT JOIN shown USING (InvoiceLineID)
"""
