"""Quality reports and quarantine from flagged rows.

All three functions take rows already passed through
:func:`zoneflow.operators.rules.flag_violations` (so a suite costs one scan
whatever its size) and work per group, normally ``batchID``:

* :func:`quarantine_rows` -- each failing row once per rule it fails, with
  ``error_desc`` set to the rule's dimension;
* :func:`quality_report` -- one row per (group, rule) with status, counts and
  percentages, from a single aggregate;
* :func:`unexpected_values` -- every distinct offending value per rule with
  its number of rows, instead of a list gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.render import value_text
from zoneflow.operators.rules import (
    DISTINCT_COUNT_BETWEEN,
    NOT_NULL,
    OF_TYPE,
    Rule,
    flag_column,
    flag_names,
    type_name,
    violation,
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("expectation_type", T.StringType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("percent", T.DoubleType()),
        T.StructField("observed_value", T.StringType()),
    ]
)

PASSED = "PASSED"
FAILED = "FAILED"


def quarantine_rows(
    flagged: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str] | None = None,
    with_rule_id: bool = False,
) -> DataFrame:
    """Each row failing a row-level rule, once per failed rule.

    Output: ``columns`` (default: the unflagged columns), ``error_desc`` (the
    rule's dimension) and optionally ``rule_id``.
    """
    flags = set(flag_names(rules))
    keep = list(columns) if columns is not None else [c for c in flagged.columns if c not in flags]
    hits = [
        F.when(F.col(flag_column(i)), F.struct(F.lit(r.dimension).cast("string").alias("d"), F.lit(r.rule_id).alias("r")))
        for i, r in enumerate(rules)
        if r.row_level
    ]
    if not hits:
        empty = flagged.where(F.lit(False)).select(*keep, F.lit(None).cast("string").alias("error_desc"))
        return empty.withColumn("rule_id", F.lit(None).cast("string")) if with_rule_id else empty
    failed = F.filter(F.array(*hits), lambda x: x.isNotNull())
    out = flagged.where(F.size(failed) > 0).select(*keep, F.explode(failed).alias("__hit"))
    extra = [F.col("__hit.d").alias("error_desc")]
    if with_rule_id:
        extra.append(F.col("__hit.r").alias("rule_id"))
    return out.select(*keep, *extra)


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * F.lit(100.0), F.when(den > 0, den.cast("double")))


#: What a report counts of a group, and the report's entries made of these counts.
ReportColumns = tuple[list[Column], list[Column]]


def report_columns(types: Mapping[str, T.DataType], rules: Sequence[Rule]) -> ReportColumns:
    """The columns of :func:`quality_report` for rows with these types."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        if r.row_level:
            aggs.append(F.count_if(F.col(flag_column(i))).alias(f"__bad_{i}"))
            if r.name != NOT_NULL:
                aggs.append(F.count(F.col(r.column)).alias(f"__present_{i}"))
        elif r.name == DISTINCT_COUNT_BETWEEN:
            aggs.append(F.count_distinct(F.col(r.column)).alias(f"__distinct_{i}"))

    entries = []
    rows = F.col("__rows")
    for i, r in enumerate(rules):
        if r.row_level:
            bad = F.col(f"__bad_{i}")
            den = rows if r.name == NOT_NULL else F.col(f"__present_{i}")
            pct = _pct(bad, den)
            entries.append(
                F.struct(
                    F.lit(r.rule_id).alias("rule_id"),
                    F.lit(r.column).alias("column"),
                    F.lit(r.dimension).cast("string").alias("dimension"),
                    F.when(bad > 0, F.lit(FAILED)).otherwise(F.lit(PASSED)).alias("status"),
                    F.lit(r.name).alias("expectation_type"),
                    bad.cast("long").alias("unexpected_count"),
                    rows.cast("long").alias("element_count"),
                    pct.alias("unexpected_percent"),
                    (F.lit(100.0) - pct).alias("percent"),
                    F.lit(None).cast("string").alias("observed_value"),
                )
            )
        else:
            if r.name == OF_TYPE:
                observed = F.lit(type_name(types[r.column]))
                ok = observed == F.lit(r.params.get("type"))
            else:
                distinct = F.col(f"__distinct_{i}")
                lo, hi = r.params.get("min_value"), r.params.get("max_value")
                ok = F.lit(True)
                if lo is not None:
                    ok = ok & (distinct >= F.lit(lo))
                if hi is not None:
                    ok = ok & (distinct <= F.lit(hi))
                observed = distinct.cast("string")
            entries.append(
                F.struct(
                    F.lit(r.rule_id).alias("rule_id"),
                    F.lit(r.column).alias("column"),
                    F.lit(r.dimension).cast("string").alias("dimension"),
                    F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
                    F.lit(r.name).alias("expectation_type"),
                    F.lit(None).cast("long").alias("unexpected_count"),
                    F.lit(None).cast("long").alias("element_count"),
                    F.lit(None).cast("double").alias("unexpected_percent"),
                    F.lit(None).cast("double").alias("percent"),
                    observed.alias("observed_value"),
                )
            )
    return aggs, entries


def quality_report(flagged: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ("batchID",),
                   columns: ReportColumns | None = None) -> DataFrame:
    """One report row per (group, rule) from a single aggregate.

    Row-level rules: ``unexpected_count`` violations, ``unexpected_percent``
    over non-null values (all rows for not-null; null when there are none),
    ``percent = 100 - unexpected_percent``, status FAILED on any violation.
    Column-level rules: ``observed_value`` is the declared type name or the
    exact distinct count, counts and percentages are null. ``columns`` are the rules'
    :func:`report_columns` if the caller has them already.
    """
    aggs, entries = columns or report_columns({f.name: f.dataType for f in flagged.schema.fields}, rules)
    summary = flagged.groupBy(*group_by).agg(*aggs) if group_by else flagged.agg(*aggs)
    if not entries:
        return summary.where(F.lit(False)).select(
            *group_by, *[F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields]
        )
    return summary.select(*group_by, F.inline(F.array(*entries)))


def unexpected_values(flagged: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ("batchID",)) -> DataFrame:
    """Every distinct offending value per (group, row-level rule) with its count.

    ``value`` is the typed value as text (integers in decimal, doubles in
    short decimal form, timestamps ``yyyy-MM-dd HH:mm:ss[.f]``); a not-null
    violation gives null. The counts are pre-aggregated before the shuffle, so
    a value repeated on many rows costs one row per task.
    """
    types = {f.name: f.dataType for f in flagged.schema.fields}
    hits = [
        F.when(
            F.col(flag_column(i)),
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.column).alias("column"),
                (F.lit(None).cast("string") if r.name == NOT_NULL else value_text(F.col(r.column), types[r.column])).alias(
                    "value"
                ),
            ),
        )
        for i, r in enumerate(rules)
        if r.row_level
    ]
    if not hits:
        return flagged.where(F.lit(False)).select(
            *group_by,
            F.lit(None).cast("string").alias("rule_id"),
            F.lit(None).cast("string").alias("column"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("long").alias("occurrences"),
        )
    failed = F.filter(F.array(*hits), lambda x: x.isNotNull())
    exploded = flagged.where(F.size(failed) > 0).select(*group_by, F.inline(failed))
    return exploded.groupBy(*group_by, "rule_id", "column", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def rule_offenders(values: DataFrame, rule: Rule, data_type: T.DataType) -> DataFrame:
    """Distinct offending values of one row-level rule, typed, with counts.

    ``values`` holds the checked column (named as the rule's column); the
    output is ``(value, occurrences)``. Uniqueness is not handled here.
    """
    bad = values.where(violation(rule, F.col(rule.column), data_type))
    return bad.groupBy(F.col(rule.column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
