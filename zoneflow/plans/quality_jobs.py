"""Quality jobs: single rules over whole tables, suite reports and quarantine.

The single-rule jobs check one column of a landed table, typed as the bronze
zone types it, over every row, and list each distinct offending value with
its number of rows (no rows means the rule passes).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import rules as R
from zoneflow.operators.conform import BATCH, conform
from zoneflow.operators.quality import FAILED, rule_offenders
from zoneflow.operators.rules import REQUIRED_PARAMETERS, RULE_NAMES, Rule
from zoneflow.operators.suggest import as_catalog, as_table, suggest_rules
from zoneflow.plans.duckdb_text import double_cast, int_cast
from zoneflow.plans.history import LOAD, TableHistory, dedup_landing
from zoneflow.plans.load_jobs import INVOICE_REPLAY_CTE, INVOICE_RULE_VIOLATIONS
from zoneflow.sources.catalog import SourceCatalog
from zoneflow.sources.zones import scratch_folder

INVOICE_LINES = "invoice_line_landing"
STOCK_ITEMS = "stock_item_landing"
STOCK_LEVELS = "stock_level_landing"
DELIVERY_LOG = "delivery_log_landing"
SUPPLIERS = "supplier_landing"


def _typed_column(cat: SourceCatalog, table: str, column: str) -> tuple[DataFrame, object]:
    """All rows of ``table`` with ``column`` typed as bronze types it."""
    spec = cat.spec(table)
    typed = conform(cat.table(table).select(*spec.column_names), spec, batch_col=None)
    return typed.select(column), spec.types[column]


def _single_rule(spark: SparkSession, root: str, table: str, rule: Rule) -> DataFrame:
    cat = SourceCatalog(spark, root)
    values, dtype = _typed_column(cat, table, rule.column)
    return rule_offenders(values, rule, dtype)


def _catalog_rule(cat: SourceCatalog, table: str, column: str, name: str) -> Rule:
    for r in cat.suite(table):
        if r.column == column and r.name == name:
            return r
    raise ValueError(f"no {name} rule on {table}.{column} in the rule catalogue")


def rule_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines whose stock item id is missing after typing."""
    return _single_rule(spark, root, INVOICE_LINES, Rule("StockItemID", 1, R.NOT_NULL, "Completeness"))


def rule_in_set(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line tax rates outside {10, 15}."""
    return _single_rule(spark, root, INVOICE_LINES, Rule("TaxRate", 1, R.IN_SET, "Validity", {"value_set": [10, 15]}))


def rule_length_equal(spark: SparkSession, root: str) -> DataFrame:
    """Stock-item barcodes not exactly 13 characters long."""
    return _single_rule(spark, root, STOCK_ITEMS, Rule("Barcode", 1, R.LENGTH_EQUAL, "Validity", {"value": 13}))


def rule_length_between(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line descriptions shorter than 1 or longer than 200 characters."""
    rule = Rule("Description", 1, R.LENGTH_BETWEEN, "Validity", {"min_value": 1, "max_value": 200})
    return _single_rule(spark, root, INVOICE_LINES, rule)


def rule_between(spark: SparkSession, root: str) -> DataFrame:
    """Supplier payment terms outside 7 to 30 days."""
    rule = Rule("PaymentDays", 1, R.BETWEEN, "Validity", {"min_value": 7, "max_value": 30})
    return _single_rule(spark, root, SUPPLIERS, rule)


def rule_greater_than(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line quantities that are not strictly positive."""
    return _single_rule(spark, root, INVOICE_LINES, Rule("Quantity", 1, R.GREATER_THAN, "Validity", {"min_value": 0}))


def rule_greater_equal(spark: SparkSession, root: str) -> DataFrame:
    """Negative stock quantities on hand."""
    rule = Rule("QuantityOnHand", 1, R.GREATER_EQUAL, "Validity", {"min_value": 0})
    return _single_rule(spark, root, STOCK_LEVELS, rule)


def rule_less_than(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line unit prices of 1000 or more."""
    return _single_rule(spark, root, INVOICE_LINES, Rule("UnitPrice", 1, R.LESS_THAN, "Validity", {"max_value": 1000}))


def rule_less_equal(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line quantities above 250."""
    return _single_rule(spark, root, INVOICE_LINES, Rule("Quantity", 1, R.LESS_EQUAL, "Validity", {"max_value": 250}))


def rule_match_regex(spark: SparkSession, root: str) -> DataFrame:
    """Supplier phone numbers in which the configured phone pattern occurs nowhere."""
    cat = SourceCatalog(spark, root)
    return _single_rule(spark, root, SUPPLIERS, _catalog_rule(cat, SUPPLIERS, "PhoneNumber", R.MATCH_REGEX))


def rule_not_match_regex(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line descriptions containing markup brackets."""
    rule = Rule("Description", 1, R.NOT_MATCH_REGEX, "Validity", {"regex": "[<>]"})
    return _single_rule(spark, root, INVOICE_LINES, rule)


# Layout of delivery event times: date, time and one to six fraction digits.
EVENT_TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def rule_strftime_format(spark: SparkSession, root: str) -> DataFrame:
    """Delivery event times that do not parse in full as ``EVENT_TIME_FORMAT``."""
    rule = Rule("EventTime", 1, R.STRFTIME_FORMAT, "Validity", {"format": EVENT_TIME_FORMAT})
    return _single_rule(spark, root, DELIVERY_LOG, rule)


def rule_unique(spark: SparkSession, root: str) -> DataFrame:
    """Per load, invoice line ids occurring on two or more deduplicated rows."""
    cat = SourceCatalog(spark, root)
    spec = cat.spec(INVOICE_LINES)
    key = spec.keys[0]
    bronze = conform(dedup_landing(cat.table(INVOICE_LINES), spec), spec, batch_col=None)
    return (
        bronze.where(F.col(key).isNotNull())
        .groupBy(LOAD, F.col(key).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def rule_distinct_count_between(spark: SparkSession, root: str) -> DataFrame:
    """Whether the number of distinct package types lies within the configured bounds."""
    cat = SourceCatalog(spark, root)
    rule = _catalog_rule(cat, INVOICE_LINES, "PackageTypeID", R.DISTINCT_COUNT_BETWEEN)
    values, _ = _typed_column(cat, INVOICE_LINES, rule.column)
    lo, hi = rule.params.get("min_value"), rule.params.get("max_value")
    observed = F.count_distinct(rule.column)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (observed >= F.lit(lo))
    if hi is not None:
        ok = ok & (observed <= F.lit(hi))
    return values.agg(
        observed.cast("long").alias("observed"),
        F.lit(lo).cast("long").alias("min_value"),
        F.lit(hi).cast("long").alias("max_value"),
        ok.alias("passed"),
    )


def rule_of_type(spark: SparkSession, root: str) -> DataFrame:
    """Each of-type rule of the catalogue against the column's declared type."""
    cat = SourceCatalog(spark, root)
    names = {
        "int": "IntegerType", "bigint": "LongType", "double": "DoubleType", "string": "StringType",
        "timestamp": "TimestampType", "date": "DateType", "binary": "BinaryType",
    }
    declared = cat.resolved.select(
        F.col("table_name").alias("suite_name"),
        "column_name",
        F.coalesce(*[F.when(F.col("spark_type") == k, F.lit(v)) for k, v in names.items()]).alias("observed"),
    )
    rules = cat.rule_catalog.where(F.col("rule_name") == R.OF_TYPE).select(
        "suite_name", "column_name", F.col("rule_seq").cast("int").alias("rule_seq"),
        F.get_json_object("add_info", "$.type").alias("expected"),
    )
    return rules.join(declared, ["suite_name", "column_name"], "left").select(
        "suite_name", "column_name", "rule_seq", "expected", "observed",
        F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)).alias("passed"),
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load, one report row per configured invoice-line rule."""
    return SourceCatalog(spark, root).history(INVOICE_LINES).report()


def unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    """Per load and failed rule, each distinct offending invoice-line value."""
    return SourceCatalog(spark, root).history(INVOICE_LINES).unexpected()


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per load, each supplier row failing a row-level rule, once per rule."""
    h = SourceCatalog(spark, root).history(SUPPLIERS)
    return h.errors([*h.spec.column_names, BATCH], with_rule_id=True)


def _suite_histories(cat: SourceCatalog) -> list[tuple[str, TableHistory]]:
    out = []
    for table in cat.tables():
        if cat.suite(table):
            out.append((table, cat.history(table)))
    return out


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per table, load and dimension: error records and distinct rows quarantined."""
    cat = SourceCatalog(spark, root)
    parts = []
    for table, h in _suite_histories(cat):
        dims = sorted({r.dimension for r in h.rules if r.row_level}, key=lambda d: (d is None, d or ""))
        if not dims:
            continue
        aggs = []
        for d in dims:
            idx = [i for i, r in enumerate(h.rules) if r.row_level and r.dimension == d]
            records = sum((F.col(R.flag_column(i)).cast("long") for i in idx), F.lit(0).cast("long"))
            rows = F.lit(False)
            for i in idx:
                rows = rows | F.col(R.flag_column(i))
            aggs.append(F.struct(F.lit(d).cast("string").alias("error_desc"), F.sum(records).alias("error_rows"),
                                 F.count_if(rows).alias("rows_quarantined")))
        per_batch = h.flagged.groupBy(BATCH).agg(F.array(*aggs).alias("__dims"))
        parts.append(
            per_batch.select(F.lit(table).alias("table_name"), BATCH, F.inline("__dims"))
            .where(F.col("error_rows") > 0)
            .select("table_name", BATCH, "error_desc", F.col("error_rows").cast("long"), F.col("rows_quarantined").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table's suite report per load in one result, to compare suites across tables."""
    cat = SourceCatalog(spark, root)
    parts = [h.report().select(F.lit(table).alias("table_name"), "*") for table, h in _suite_histories(cat)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per table and rule over all loads: loads checked, loads failed, total unexpected."""
    cat = SourceCatalog(spark, root)
    parts = []
    for table, h in _suite_histories(cat):
        rep = h.report()
        parts.append(
            rep.groupBy("rule_id")
            .agg(
                F.first("expectation_type").alias("rule_name"),
                F.first("dimension").alias("dimension"),
                F.count(F.lit(1)).alias("loads_checked"),
                F.count_if(F.col("status") == FAILED).alias("loads_failed"),
                F.sum("unexpected_count").alias("unexpected_total"),
            )
            .select(F.lit(table).alias("table_name"), "rule_id", "rule_name", "dimension",
                    "loads_checked", "loads_failed", F.col("unexpected_total").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_total_differs(params: dict[str, Any]) -> Column:
    """Whether quantity, price and tax miss the line's total by more than ``tolerance``."""
    total = F.col("Quantity") * F.col("UnitPrice") + F.col("TaxAmount")
    return F.abs(total - F.col("ExtendedPrice")) > F.lit(float(params["tolerance"]))


LINE_TOTAL_RULE = {
    "column_name": "ExtendedPrice",
    "rule_seq": 1,
    "rule_name": "check_line_total",
    "rule_dimension": "Accuracy",
    "add_info": '{"tolerance": 0.005}',
}


def quality_check_user_rule(spark: SparkSession, root: str) -> DataFrame:
    """Error rows of every invoice-line load under its suite and a rule that checks line totals."""
    cat = SourceCatalog(spark, root)
    added = R.rules_from_rows([LINE_TOTAL_RULE], own={"check_line_total": line_total_differs})
    spec = cat.spec(INVOICE_LINES)
    history = TableHistory(cat.table(INVOICE_LINES), spec, [*cat.suite(INVOICE_LINES), *added])
    return history.errors([*spec.column_names, BATCH], with_rule_id=True)


def _usable_rule(entry: dict[str, Any], columns: Sequence[str]) -> Rule | None:
    """The rule of a catalogue entry; None if it configures nothing or can't be evaluated."""
    try:
        if R.missing_parameters(entry["rule_name"], R.parse_add_info(entry["add_info"])) or entry["column_name"] not in columns:
            return None
        return next(iter(R.rules_from_rows([entry])), None)
    except ValueError:
        return None


def suggest_rule_suite(spark: SparkSession, root: str) -> DataFrame:
    """A proposed rule suite for every table of the dictionary, from all its loads.

    The suites are also written as a rule catalogue, ready for a load, to a new
    ``suggested-rules`` folder under the checkpoint folder.
    """
    cat = SourceCatalog(spark, root)
    typed = {t: (TableHistory(cat.table(t), cat.spec(t), []).bronze, cat.spec(t).types) for t in cat.tables()}
    suggestions = suggest_rules(typed, LOAD)
    as_catalog(spark, suggestions).write.parquet(scratch_folder(spark, "suggested-rules"))
    return as_table(spark, suggestions)


def rule_catalog_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per rule catalogue entry, how many rows it quarantines, and how many no other entry would.

    Entries that can't be evaluated have no counts. One aggregate per table serves its whole suite.
    """
    cat = SourceCatalog(spark, root)
    suites: dict[str, list[dict[str, Any]]] = {}
    for row in cat.rule_catalog.collect():  # configuration: a row per rule
        suites.setdefault(row["suite_name"], []).append(row.asDict())
    parts = []
    for table, entries in sorted(suites.items()):
        spec = cat.spec(table)
        found = [_usable_rule(e, spec.column_names) for e in entries]
        rules = [r for r in found if r is not None]
        flagged = TableHistory(cat.table(table), spec, rules).flagged
        flags = {id(r): F.col(R.flag_column(k)) for k, r in enumerate(rules) if r.row_level}
        failed = sum((f.cast("int") for f in flags.values()), F.lit(0))
        counts, rows = [F.count(F.lit(1)).alias("rows")], []
        for k, (entry, rule) in enumerate(zip(entries, found, strict=True)):
            bad = only = F.lit(0)
            if rule is None and entry["rule_name"] is not None:
                bad = only = F.lit(None)
            elif rule is not None and rule.row_level:
                counts += [F.count_if(flags[id(rule)]).alias(f"bad_{k}"), F.count_if(flags[id(rule)] & (failed == 1)).alias(f"only_{k}")]
                bad, only = F.col(f"bad_{k}"), F.col(f"only_{k}")
            rows.append(
                F.struct(
                    F.lit(table).alias("suite_name"),
                    F.lit(entry["column_name"]).cast("string").alias("column_name"),
                    F.lit(entry["rule_seq"]).cast("int").alias("rule_seq"),
                    F.lit(entry["rule_name"]).cast("string").alias("rule_name"),
                    F.col("rows").alias("rows_checked"),
                    bad.cast("long").alias("rows_quarantined"),
                    only.cast("long").alias("rows_only_here"),
                )
            )
        parts.append(flagged.agg(*counts).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def rule_catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the rule catalogue: unknown rules, bad parameters, unknown columns."""
    cat = SourceCatalog(spark, root)
    rc = cat.rule_catalog.where(F.col("rule_name").isNotNull())
    keys = F.json_object_keys("add_info")
    issues = [F.when(~F.col("rule_name").isin(list(RULE_NAMES)), F.lit("unknown_rule"))]
    issues.append(F.when(keys.isNull(), F.lit("bad_add_info")))
    missing = F.lit(False)
    for name, params in REQUIRED_PARAMETERS.items():
        present = F.lit(True)
        for p in params:
            present = present & F.get_json_object("add_info", f"$.{p}").isNotNull()
        missing = missing | ((F.col("rule_name") == name) & keys.isNotNull() & ~present)
    issues.append(F.when(missing, F.lit("missing_parameter")))
    known = cat.dictionary.select(
        F.col("TableName").alias("suite_name"), F.col("ColumnName").alias("column_name"), F.lit(True).alias("__known")
    ).distinct()
    checked = rc.join(known, ["suite_name", "column_name"], "left")
    issues.append(F.when(F.col("__known").isNull(), F.lit("unknown_column")))
    return checked.select(
        "suite_name", "column_name", F.col("rule_seq").cast("int").alias("rule_seq"),
        F.explode(F.filter(F.array(*issues), lambda x: x.isNotNull())).alias("issue"),
    )



# DuckDB reference SQL for the single-rule jobs, used by the tests. Landed text
# is typed as the bronze zone types it: null text becomes "" first, numbers
# must match the decimal syntax after trimming ASCII white space, integers are
# truncated toward zero and null outside their range.
_duck_int = int_cast
_duck_double = double_cast


def _offenders_sql(value_expr: str, table: str, violated: str) -> str:
    return (
        f"SELECT value, CAST(count(*) AS BIGINT) AS occurrences FROM "
        f"(SELECT {value_expr} AS value FROM {table}) WHERE {violated} GROUP BY value"
    )


RULE_NOT_NULL_SQL = _offenders_sql(_duck_int("StockItemID", "BIGINT"), "invoice_line_landing", "value IS NULL")
RULE_IN_SET_SQL = _offenders_sql(_duck_double("TaxRate"), "invoice_line_landing", "value IS NOT NULL AND value NOT IN (10, 15)")
RULE_LENGTH_EQUAL_SQL = _offenders_sql("coalesce(Barcode, '')", "stock_item_landing", "length(value) <> 13")
RULE_LENGTH_BETWEEN_SQL = _offenders_sql(
    "coalesce(Description, '')", "invoice_line_landing", "length(value) < 1 OR length(value) > 200"
)
RULE_BETWEEN_SQL = _offenders_sql(
    _duck_int("PaymentDays", "INTEGER"), "supplier_landing", "value IS NOT NULL AND (value < 7 OR value > 30)"
)
RULE_GREATER_THAN_SQL = _offenders_sql(_duck_int("Quantity", "INTEGER"), "invoice_line_landing", "value IS NOT NULL AND NOT value > 0")
RULE_GREATER_EQUAL_SQL = _offenders_sql(
    _duck_int("QuantityOnHand", "INTEGER"), "stock_level_landing", "value IS NOT NULL AND NOT value >= 0"
)
RULE_LESS_THAN_SQL = _offenders_sql(_duck_double("UnitPrice"), "invoice_line_landing", "value IS NOT NULL AND NOT value < 1000")
RULE_LESS_EQUAL_SQL = _offenders_sql(_duck_int("Quantity", "INTEGER"), "invoice_line_landing", "value IS NOT NULL AND NOT value <= 250")
RULE_NOT_MATCH_REGEX_SQL = _offenders_sql(
    "coalesce(Description, '')", "invoice_line_landing", "regexp_matches(value, '[<>]')"
)
RULE_MATCH_REGEX_SQL = _offenders_sql(
    "coalesce(PhoneNumber, '')",
    "supplier_landing",
    "NOT regexp_matches(value, (SELECT json_extract_string(add_info, '$.regex') FROM rule_catalog "
    "WHERE suite_name = 'supplier_landing' AND column_name = 'PhoneNumber' "
    "AND rule_name = 'check_values_to_match_regex'))",
)
RULE_UNIQUE_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, InvoiceLineID ORDER BY
      InvoiceID NULLS FIRST, StockItemID NULLS FIRST, Description NULLS FIRST, PackageTypeID NULLS FIRST,
      Quantity NULLS FIRST, UnitPrice NULLS FIRST, TaxRate NULLS FIRST, TaxAmount NULLS FIRST,
      LineProfit NULLS FIRST, ExtendedPrice NULLS FIRST, LastEditedBy NULLS FIRST, LastEditedWhen NULLS FIRST,
      landed_at NULLS FIRST) AS rn
    FROM invoice_line_landing
  ) WHERE rn = 1
)
SELECT load_id, value, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT load_id, {_duck_int("InvoiceLineID", "BIGINT")} AS value FROM kept)
WHERE value IS NOT NULL GROUP BY load_id, value HAVING count(*) > 1
"""


# The invoice-line suite's report per batch: (rule_id, column, dimension, rule
# name, violation index in INVOICE_RULE_VIOLATIONS or None for column-level).
_INVOICE_REPORT_RULES = (
    ("InvoiceLineID:1", "InvoiceLineID", "Completeness", "check_values_to_not_be_null", 0),
    ("InvoiceLineID:2", "InvoiceLineID", "Uniqueness", "check_values_to_be_unique", 1),
    ("Quantity:1", "Quantity", "Validity", "check_values_to_be_greater_than", 2),
    ("Quantity:2", "Quantity", "Validity", "check_values_to_be_less_than_or_equal_to", 3),
    ("UnitPrice:1", "UnitPrice", "Validity", "check_values_to_be_greater_than_or_equal_to", 4),
    ("TaxRate:1", "TaxRate", "Validity", "check_values_to_be_in_set", 5),
    ("TaxRate:2", "TaxRate", "Validity", "check_values_to_be_less_than", 6),
    ("Description:1", "Description", "Validity", "check_values_to_not_match_regex", 7),
    ("Description:2", "Description", "Validity", "check_value_lengths_to_be_between", 8),
    ("StockItemID:1", "StockItemID", "Completeness", "check_values_to_not_be_null", 9),
)


def _report_branch(rule_id: str, column: str, dimension: str, name: str, i: int) -> str:
    den = "count(*)" if name == "check_values_to_not_be_null" else f"count({column})"
    pct = f"CASE WHEN {den} > 0 THEN CAST(100.0 * count(*) FILTER (WHERE v{i}) / {den} AS DOUBLE) END"
    return (
        f"SELECT batchID, '{rule_id}' AS rule_id, '{column}' AS \"column\", '{dimension}' AS dimension, "
        f"CASE WHEN count(*) FILTER (WHERE v{i}) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, "
        f"'{name}' AS expectation_type, CAST(count(*) FILTER (WHERE v{i}) AS BIGINT) AS unexpected_count, "
        f"CAST(count(*) AS BIGINT) AS element_count, {pct} AS unexpected_percent, 100.0 - {pct} AS percent, "
        f"CAST(NULL AS VARCHAR) AS observed_value FROM checked GROUP BY batchID"
    )


SUITE_REPORT_SQL = (
    INVOICE_REPLAY_CTE
    + ", checked AS (SELECT *, "
    + ", ".join(f"({cond}) AS v{i}" for i, (_, cond) in enumerate(INVOICE_RULE_VIOLATIONS))
    + " FROM typed)\n"
    + "\nUNION ALL\n".join(_report_branch(*r) for r in _INVOICE_REPORT_RULES)
    + """
UNION ALL
SELECT batchID, 'Quantity:3', 'Quantity', 'Consistency', 'PASSED', 'check_values_to_be_of_type',
       NULL, NULL, NULL, NULL, 'IntegerType' FROM checked GROUP BY batchID
UNION ALL
SELECT batchID, 'PackageTypeID:1', 'PackageTypeID', 'Consistency',
       CASE WHEN count(DISTINCT PackageTypeID) BETWEEN 1 AND 8 THEN 'PASSED' ELSE 'FAILED' END,
       'check_unique_value_count_to_be_between', NULL, NULL, NULL, NULL,
       CAST(count(DISTINCT PackageTypeID) AS VARCHAR) FROM checked GROUP BY batchID
"""
)

PACKAGE_TYPE_COUNT_SQL = f"""
WITH r AS (
  SELECT TRY_CAST(json_extract(add_info, '$.min_value') AS BIGINT) AS lo,
         TRY_CAST(json_extract(add_info, '$.max_value') AS BIGINT) AS hi
  FROM rule_catalog WHERE suite_name = 'invoice_line_landing' AND column_name = 'PackageTypeID'
    AND rule_name = 'check_unique_value_count_to_be_between'
),
o AS (SELECT CAST(count(DISTINCT {int_cast("PackageTypeID", "INTEGER")}) AS BIGINT) AS observed FROM invoice_line_landing)
SELECT observed, lo AS min_value, hi AS max_value,
       (lo IS NULL OR observed >= lo) AND (hi IS NULL OR observed <= hi) AS passed
FROM o, r
"""

DECLARED_TYPE_CHECK_SQL = """
WITH declared AS (
  SELECT d.TableName AS suite_name, d.ColumnName AS column_name,
         CASE m.spark_type WHEN 'int' THEN 'IntegerType' WHEN 'bigint' THEN 'LongType' WHEN 'double' THEN 'DoubleType'
              WHEN 'string' THEN 'StringType' WHEN 'timestamp' THEN 'TimestampType' WHEN 'date' THEN 'DateType'
              WHEN 'binary' THEN 'BinaryType' END AS observed
  FROM data_dictionary d LEFT JOIN type_map m ON d.ColumnDataType = m.source_type
)
SELECT r.suite_name, r.column_name, CAST(r.rule_seq AS INTEGER) AS rule_seq,
       json_extract_string(r.add_info, '$.type') AS expected, d.observed,
       coalesce(d.observed = json_extract_string(r.add_info, '$.type'), false) AS passed
FROM rule_catalog r LEFT JOIN declared d ON r.suite_name = d.suite_name AND r.column_name = d.column_name
WHERE r.rule_name = 'check_values_to_be_of_type'
"""
