"""Whole-history load jobs: quarantine, staging, silver and their reports.

These compute, for every load at once, what the per-load pipeline leaves in
each zone (see :mod:`zoneflow.plans.history`). Where the one-pass replay does
not apply they run the per-load pipeline in a scratch folder instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.casting import text_to_type
from zoneflow.functions.fingerprint import FINGERPRINT
from zoneflow.operators.conform import BATCH, conform
from zoneflow.operators.dedup import dedup_by_fingerprint as content_dedup
from zoneflow.operators.dedup import latest_per_key
from zoneflow.operators.merge import upsert_by_fingerprint as merge_fingerprints
from zoneflow.operators.merge import upsert_by_key as merge_keys
from zoneflow.operators.references import orphaned_values
from zoneflow.operators.setops import detect_changes as bag_changes
from zoneflow.plans.duckdb_text import double_cast, int_cast, timestamp_cast
from zoneflow.plans.history import LOAD, TableHistory, dedup_landing
from zoneflow.plans.pipeline import TablePipeline, source_loads
from zoneflow.sources.catalog import SourceCatalog
from zoneflow.sources.zones import Zones, scratch_folder

INVOICE_LINES = "invoice_line_landing"
STOCK_ITEMS = "stock_item_landing"
STOCK_LEVELS = "stock_level_landing"
DELIVERY_LOG = "delivery_log_landing"
SUPPLIERS = "supplier_landing"
COLORS = "color_landing"


def _history(spark: SparkSession, root: str, table: str = INVOICE_LINES) -> TableHistory:
    return SourceCatalog(spark, root).history(table)


def quality_check_batch(spark: SparkSession, root: str) -> DataFrame:
    """Error-zone rows of every invoice-line load: bronze row plus ``error_desc``."""
    h = _history(spark, root)
    return h.errors([*h.spec.column_names, LOAD, "landed_at", BATCH])


def exclude_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Per load, the bronze rows that are not in the error zone: those that fail no row-level rule.

    Equal rows fail the same rules, so this is bronze minus the error rows as a bag.
    """
    h = _history(spark, root)
    return h.clean.select(*h.spec.column_names, BATCH)


def _pipeline_run(spark: SparkSession, root: str, table: str = INVOICE_LINES, upto: int | None = None):
    """Run every load (``upto`` a given one) through the per-load pipeline in a scratch folder,
    keeping each load's staged rows: the exact path when the replay does not apply."""
    cat = SourceCatalog(spark, root)
    pipe = TablePipeline(
        Zones(spark, scratch_folder(spark, f"replay-{table}")), cat.spec(table), cat.suite(table), keep_stage_history=True
    )
    source = cat.table(table)
    pipe.run_all(source if upto is None else source.where(F.col(LOAD) <= upto))
    return pipe


def stage_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every load's staged rows: clean rows that silver did not already hold."""
    h = _history(spark, root)
    if h.replayable:
        return h.staged()
    return _pipeline_run(spark, root).staged_history()


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Final silver of invoice lines after every load, with the last changing batch."""
    h = _history(spark, root)
    if h.replayable:
        return h.silver()
    return _pipeline_run(spark, root).silver()


def silver_as_of_load(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Silver of invoice lines as it stood after a load (default: the middle one), for audits of past states."""
    h = _history(spark, root)
    if load_id is None:
        loads = source_loads(h.landing)
        load_id = loads[(len(loads) + 1) // 2 - 1] if loads else 0
    if h.replayable:
        return h.as_of(load_id).silver()
    return _pipeline_run(spark, root, upto=load_id).silver()


def silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version an invoice line had in silver, with the loads that began and ended it."""
    return _history(spark, root).versions()


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per load: landed = duplicate + quarantined + unchanged + staged."""
    return _history(spark, root).load_outcomes()


def silver_growth_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Per load: inserted and updated rows and silver's size afterwards."""
    return _history(spark, root).silver_growth()


def silver_lineage_by_load(spark: SparkSession, root: str) -> DataFrame:
    """How many final silver rows each load last changed."""
    silver = _history(spark, root).silver()
    return silver.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stock-item rows of the last load that differ from every earlier row.

    An equal earlier row has the same key, so earlier loads are first narrowed to
    the last load's typed keys, two nulls being equal. That keeps or drops all
    rows of a raw key, so their deduplication comes out the same.
    """
    cat = SourceCatalog(spark, root)
    spec = cat.spec(STOCK_ITEMS)
    earlier, last = _split_last(cat.table(STOCK_ITEMS))
    key = spec.keys[0]
    typed = text_to_type(F.col(key), spec.types[key])
    keys = last.select(typed.alias("__key")).distinct()
    held = earlier.join(keys, typed.eqNullSafe(F.col("__key")), "left_semi")
    clean, current = (conform(dedup_landing(rows, spec), spec, batch_col=None) for rows in (last, held))
    return bag_changes(clean, current, spec.column_names)


def _split_last(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    last = df.agg(F.max(LOAD)).scalar()
    return df.where(F.col(LOAD) < last), df.where(F.col(LOAD) == last)


def _upsert_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    cat = SourceCatalog(spark, root)
    spec = cat.spec(table)
    df = cat.table(table)
    earlier, last = _split_last(df)
    target = latest_per_key(earlier, spec.keys, LOAD)
    source = latest_per_key(last, spec.keys, LOAD)
    return merge_keys(target, source, spec.keys)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The last stock-item load merged into the state of the earlier loads."""
    return _upsert_latest(spark, root, STOCK_ITEMS)


def upsert_by_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """The last stock-level load merged on (stock item, warehouse)."""
    return _upsert_latest(spark, root, STOCK_LEVELS)


def upsert_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The last delivery-log load merged into earlier contents by fingerprint."""
    cat = SourceCatalog(spark, root)
    spec = cat.spec(DELIVERY_LOG)
    earlier, last = _split_last(cat.table(DELIVERY_LOG))
    content = spec.column_names
    target = content_dedup(earlier.select(*content), content)
    source = content_dedup(last.select(*content), content)
    return merge_fingerprints(target, source).select(*content, FINGERPRINT)


REFERENCES = (
    (INVOICE_LINES, "StockItemID", STOCK_ITEMS),
    (STOCK_LEVELS, "StockItemID", STOCK_ITEMS),
    (STOCK_ITEMS, "SupplierID", SUPPLIERS),
    (STOCK_ITEMS, "ColorID", COLORS),
    (DELIVERY_LOG, "InvoiceID", INVOICE_LINES),
)


def silver_of(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Final silver of a table after all its loads."""
    h = _history(spark, root, table)
    if h.replayable:
        return h.silver()
    return _pipeline_run(spark, root, table).silver()


def silver_versions(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every version that a row of a keyed table had in silver, with the load that brought it (``from_load``)."""
    h = _history(spark, root, table)
    if h.replayable:
        return h.versions()
    pipe = _pipeline_run(spark, root, table)
    _, refused = pipe.current.loads()
    staged = pipe.staged_history().withColumn("from_load", F.col(BATCH).cast("long")).drop(BATCH)
    return staged.where(~F.col("from_load").isin(sorted(refused)))


def orphaned_references(spark: SparkSession, root: str) -> DataFrame:
    """Values in silver that refer to a row which the silver table they point to lacks.

    ``landed`` tells whether such a row ever came: then a rule or a failed load
    keeps it out of silver; else the source never sent it.
    """
    cat = SourceCatalog(spark, root)
    values, silver = Zones(spark, scratch_folder(spark, "references")), {}
    for table in {t for reference in REFERENCES for t in (reference[0], reference[2])}:
        h = cat.history(table)
        if h.spec.keys and not h.replayable:
            silver[table] = _pipeline_run(spark, root, table).silver()
            continue
        columns = sorted({column for referring, column, target in REFERENCES if table in (referring, target)})
        # a keyless table has each clean content once
        rows = h.narrowed(columns).silver() if h.replayable else h.clean.select(*h.spec.column_names).distinct()
        # several references read a table, so its loads are worked out once
        rows = rows.select(*columns)
        values.overwrite(rows, "silver", table)
        silver[table] = values.read("silver", table, rows.schema)
    parts = []
    for table, column, target in REFERENCES:
        typed = text_to_type(F.col(column), cat.spec(target).types[column])
        found = orphaned_values(silver[table], column, silver[target], cat.table(target), typed)
        parts.append(found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def late_edit_report(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines re-landed with an edit time older than the previous version's."""
    h = _history(spark, root)
    key, edited = h.spec.keys[0], "LastEditedWhen"
    rows = h.bronze.where(F.col(key).isNotNull()).select(key, LOAD, edited)
    per_load = rows.groupBy(key, LOAD).agg(F.max(edited).alias("__max_edited"))
    w = Window.partitionBy(key).orderBy(LOAD)
    previous = per_load.select(
        key,
        LOAD,
        F.lag(LOAD).over(w).alias("previous_load_id"),
        F.lag("__max_edited").over(w).alias("previous_edited"),
    ).where(F.col("previous_edited").isNotNull())
    return (
        rows.where(F.col(edited).isNotNull())
        .join(previous, [key, LOAD])
        .where(F.col(edited) < F.col("previous_edited"))
        .select(key, LOAD, edited, "previous_load_id", "previous_edited")
        .distinct()
    )


def key_collision_after_cast(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed as different texts that become equal after the cast."""
    cat = SourceCatalog(spark, root)
    parts = []
    for table in (INVOICE_LINES, STOCK_ITEMS, SUPPLIERS, COLORS):
        spec = cat.spec(table)
        if len(spec.keys) != 1:
            continue
        key = spec.keys[0]
        typed = text_to_type(F.col(key), spec.types[key]).cast("long")
        per_text = (
            cat.table(table)
            .select(F.col(key).alias("raw"), typed.alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value", "raw")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            per_text.groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("raw_variants"), F.sum("n").alias("rows"))
            .where(F.col("raw_variants") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "raw_variants", F.col("rows").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB reference SQL, used by the tests.
STOCK_ITEM_COLUMNS = (
    "StockItemID", "StockItemName", "SupplierID", "ColorID", "UnitPackageID", "OuterPackageID", "Brand", "Size",
    "LeadTimeDays", "QuantityPerOuter", "IsChillerStock", "Barcode", "TaxRate", "UnitPrice", "RecommendedRetailPrice",
    "TypicalWeightPerUnit", "MarketingComments", "CustomFields", "Tags", "ValidFrom", "load_id", "landed_at",
)
STOCK_LEVEL_COLUMNS = (
    "StockItemID", "WarehouseCode", "QuantityOnHand", "BinLocation", "LastStocktakeQuantity", "LastCostPrice",
    "ReorderLevel", "TargetStockLevel", "LastEditedWhen", "load_id", "landed_at",
)


def _latest_sql(table: str, keys: tuple[str, ...], columns: tuple[str, ...], where: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in columns if c not in keys and c != "load_id")
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY load_id DESC, {order}) AS rn FROM {table} WHERE {where}) WHERE rn = 1"
    )


def _upsert_latest_sql(table: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    last = f"(SELECT max(load_id) FROM {table})"
    match = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    return f"""
WITH t AS ({_latest_sql(table, keys, columns, f"load_id < {last}")}),
     s AS ({_latest_sql(table, keys, columns, f"load_id = {last}")})
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {match})
UNION ALL
SELECT * FROM s
"""


LATEST_STOCK_ITEMS_MERGED_SQL = _upsert_latest_sql("stock_item_landing", ("StockItemID",), STOCK_ITEM_COLUMNS)
LATEST_STOCK_LEVELS_MERGED_SQL = _upsert_latest_sql("stock_level_landing", ("StockItemID", "WarehouseCode"), STOCK_LEVEL_COLUMNS)

_DELIVERY_FINGERPRINT = """sha256(
  CASE WHEN InvoiceID IS NULL THEN 'n' ELSE 'v' || length(InvoiceID) || ':' || InvoiceID END ||
  CASE WHEN EventTime IS NULL THEN 'n' ELSE 'v' || length(EventTime) || ':' || EventTime END ||
  CASE WHEN EventKind IS NULL THEN 'n' ELSE 'v' || length(EventKind) || ':' || EventKind END ||
  CASE WHEN DriverRef IS NULL THEN 'n' ELSE 'v' || length(DriverRef) || ':' || DriverRef END ||
  CASE WHEN Comment IS NULL THEN 'n' ELSE 'v' || length(Comment) || ':' || Comment END)"""

DISTINCT_DELIVERY_CONTENT_SQL = f"""
SELECT InvoiceID, EventTime, EventKind, DriverRef, Comment, {_DELIVERY_FINGERPRINT} AS row_sha2
FROM (SELECT DISTINCT InvoiceID, EventTime, EventKind, DriverRef, Comment FROM delivery_log_landing)
"""


INVOICE_LINE_TYPES = (
    ("InvoiceLineID", "BIGINT"), ("InvoiceID", "BIGINT"), ("StockItemID", "BIGINT"), ("Description", "VARCHAR"),
    ("PackageTypeID", "INTEGER"), ("Quantity", "INTEGER"), ("UnitPrice", "DOUBLE"), ("TaxRate", "DOUBLE"),
    ("TaxAmount", "DOUBLE"), ("LineProfit", "DOUBLE"), ("ExtendedPrice", "DOUBLE"), ("LastEditedBy", "INTEGER"),
    ("LastEditedWhen", "TIMESTAMP"),
)


def _typed_column_sql(col: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return f"coalesce({col}, '') AS {col}"
    if sql_type == "DOUBLE":
        return f"{double_cast(col)} AS {col}"
    if sql_type == "TIMESTAMP":
        return f"{timestamp_cast(col)} AS {col}"
    return f"{int_cast(col, sql_type)} AS {col}"


_LINE_COLUMNS = ", ".join(c for c, _ in INVOICE_LINE_TYPES)
_SAME_AS_PREVIOUS = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c, _ in INVOICE_LINE_TYPES
)

# The invoice-line loads replayed in SQL: dedup per load on the raw key, typing,
# the invoice-line suite of the rule catalogue (not-null and unique key,
# quantity 1..1000, unit price >= 0, tax rate in {10, 15} and < 20, description
# without markup and 1..200 characters, stock item present), then staging
# against the previous clean version of each key.
INVOICE_REPLAY_CTE = f"""
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, InvoiceLineID ORDER BY
      InvoiceID NULLS FIRST, StockItemID NULLS FIRST, Description NULLS FIRST, PackageTypeID NULLS FIRST,
      Quantity NULLS FIRST, UnitPrice NULLS FIRST, TaxRate NULLS FIRST, TaxAmount NULLS FIRST,
      LineProfit NULLS FIRST, ExtendedPrice NULLS FIRST, LastEditedBy NULLS FIRST, LastEditedWhen NULLS FIRST,
      landed_at NULLS FIRST) AS rn
    FROM invoice_line_landing
  ) WHERE rn = 1
),
typed AS (
  SELECT {", ".join(_typed_column_sql(c, t) for c, t in INVOICE_LINE_TYPES)}, load_id, landed_at,
         CAST(load_id AS VARCHAR) AS batchID
  FROM kept
),
flagged AS (
  SELECT *,
    (InvoiceLineID IS NULL)
    OR (InvoiceLineID IS NOT NULL AND count(*) OVER (PARTITION BY load_id, InvoiceLineID) > 1)
    OR (Quantity IS NOT NULL AND NOT Quantity > 0)
    OR (Quantity IS NOT NULL AND NOT Quantity <= 1000)
    OR (UnitPrice IS NOT NULL AND NOT UnitPrice >= 0)
    OR (TaxRate IS NOT NULL AND TaxRate NOT IN (10, 15))
    OR (TaxRate IS NOT NULL AND NOT TaxRate < 20)
    OR regexp_matches(Description, '[<>]')
    OR length(Description) < 1 OR length(Description) > 200
    OR (StockItemID IS NULL) AS quarantined
  FROM typed
),
clean AS (SELECT * FROM flagged WHERE NOT quarantined),
replayed AS (
  SELECT *,
    lag(load_id) OVER w IS NULL AS is_first,
    lag(load_id) OVER w IS NULL OR NOT ({_SAME_AS_PREVIOUS}) AS staged
  FROM clean
  WINDOW w AS (PARTITION BY InvoiceLineID ORDER BY load_id)
)
"""

REPLAYED_SILVER_SQL = INVOICE_REPLAY_CTE + f"""
SELECT {_LINE_COLUMNS}, CAST(last_staged AS VARCHAR) AS batchID FROM (
  SELECT *, max(load_id) OVER (PARTITION BY InvoiceLineID) AS last_load,
         max(CASE WHEN staged THEN load_id END) OVER (PARTITION BY InvoiceLineID) AS last_staged
  FROM replayed
) WHERE load_id = last_load
"""

REPLAYED_STAGE_SQL = INVOICE_REPLAY_CTE + f"""
SELECT {_LINE_COLUMNS}, batchID FROM replayed WHERE staged
"""

REPLAYED_OUTCOMES_SQL = INVOICE_REPLAY_CTE + """
SELECT l.load_id, CAST(l.n AS BIGINT) AS rows_landed,
       CAST(l.n - coalesce(k.kept, 0) AS BIGINT) AS rows_duplicate,
       CAST(coalesce(k.bad, 0) AS BIGINT) AS rows_quarantined,
       CAST(coalesce(r.unchanged, 0) AS BIGINT) AS rows_unchanged,
       CAST(coalesce(r.staged, 0) AS BIGINT) AS rows_staged
FROM (SELECT load_id, count(*) AS n FROM invoice_line_landing GROUP BY load_id) l
LEFT JOIN (SELECT load_id, count(*) AS kept, count(*) FILTER (WHERE quarantined) AS bad FROM flagged GROUP BY load_id) k
  USING (load_id)
LEFT JOIN (SELECT load_id, count(*) FILTER (WHERE NOT staged) AS unchanged, count(*) FILTER (WHERE staged) AS staged
           FROM replayed GROUP BY load_id) r USING (load_id)
"""

REPLAYED_GROWTH_SQL = INVOICE_REPLAY_CTE + """
SELECT l.load_id, CAST(coalesce(g.inserted, 0) AS BIGINT) AS inserted, CAST(coalesce(g.updated, 0) AS BIGINT) AS updated,
       CAST(sum(coalesce(g.inserted, 0)) OVER (ORDER BY l.load_id) AS BIGINT) AS silver_rows
FROM (SELECT DISTINCT load_id FROM invoice_line_landing) l
LEFT JOIN (SELECT load_id, count(*) FILTER (WHERE staged AND is_first) AS inserted,
                  count(*) FILTER (WHERE staged AND NOT is_first) AS updated
           FROM replayed GROUP BY load_id) g USING (load_id)
"""

CLEAN_BRONZE_SQL = INVOICE_REPLAY_CTE + f"""
SELECT {_LINE_COLUMNS}, batchID FROM clean
"""

TYPED_BRONZE_SQL = INVOICE_REPLAY_CTE + f"""
SELECT {_LINE_COLUMNS}, load_id, landed_at, batchID FROM typed
"""

# Error-zone rows: each typed row once per row-level rule of the invoice-line
# suite it violates, tagged with the rule's dimension.
INVOICE_RULE_VIOLATIONS = (
    ("Completeness", "InvoiceLineID IS NULL"),
    ("Uniqueness", "InvoiceLineID IS NOT NULL AND count(*) OVER (PARTITION BY load_id, InvoiceLineID) > 1"),
    ("Validity", "Quantity IS NOT NULL AND NOT Quantity > 0"),
    ("Validity", "Quantity IS NOT NULL AND NOT Quantity <= 1000"),
    ("Validity", "UnitPrice IS NOT NULL AND NOT UnitPrice >= 0"),
    ("Validity", "TaxRate IS NOT NULL AND TaxRate NOT IN (10, 15)"),
    ("Validity", "TaxRate IS NOT NULL AND NOT TaxRate < 20"),
    ("Validity", "regexp_matches(Description, '[<>]')"),
    ("Validity", "length(Description) < 1 OR length(Description) > 200"),
    ("Completeness", "StockItemID IS NULL"),
)

QUARANTINED_ROWS_SQL = INVOICE_REPLAY_CTE + ", checked AS (SELECT *, " + ", ".join(
    f"({cond}) AS v{i}" for i, (_, cond) in enumerate(INVOICE_RULE_VIOLATIONS)
) + " FROM typed)\n" + "\nUNION ALL\n".join(
    f"SELECT {_LINE_COLUMNS}, load_id, landed_at, batchID, '{dim}' AS error_desc FROM checked WHERE v{i}"
    for i, (dim, _) in enumerate(INVOICE_RULE_VIOLATIONS)
)

REPLAYED_LINEAGE_SQL = INVOICE_REPLAY_CTE + """
SELECT CAST(last_staged AS VARCHAR) AS batchID, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT *, max(load_id) OVER (PARTITION BY InvoiceLineID) AS last_load,
         max(CASE WHEN staged THEN load_id END) OVER (PARTITION BY InvoiceLineID) AS last_staged
  FROM replayed
) WHERE load_id = last_load GROUP BY last_staged
"""

KEPT_LANDING_SQL = INVOICE_REPLAY_CTE + """
SELECT * FROM kept
"""
