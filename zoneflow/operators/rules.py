"""Declarative data-quality rules.

A rule suite is configured per table as rows of ``(column_name, rule_seq,
rule_name, rule_dimension, add_info)``; ``add_info`` is a JSON object with the
rule's parameters. Each rule compiles to a Spark ``Column``:

* row-level rules give a **violation** flag per row that is never null.
  Nulls are skipped by every rule except ``check_values_to_not_be_null``;
* ``check_values_to_be_unique`` flags every copy of a value repeated within
  its group (a batch), found with an aggregate and a join rather than a
  window, so a frequent value or the null group cannot pile up in one task
  (a deduplicated key has neither: see :func:`flag_violations`);
* ``check_values_to_be_of_type`` and ``check_unique_value_count_to_be_between``
  judge the whole column and never flag rows.

Rule names are the configuration's names, accepted unchanged. A caller may add
rules of its own by name, each a function from the parameters in ``add_info`` to
a violation flag over any columns of the row (null: not violated).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.strftime import matches_strftime

# The fifteen rule names of the configuration.
NOT_NULL = "check_values_to_not_be_null"
UNIQUE = "check_values_to_be_unique"
IN_SET = "check_values_to_be_in_set"
LENGTH_EQUAL = "check_value_lengths_to_equal"
LENGTH_BETWEEN = "check_value_lengths_to_be_between"
BETWEEN = "check_values_to_be_between"
GREATER_THAN = "check_values_to_be_greater_than"
GREATER_EQUAL = "check_values_to_be_greater_than_or_equal_to"
LESS_THAN = "check_values_to_be_less_than"
LESS_EQUAL = "check_values_to_be_less_than_or_equal_to"
OF_TYPE = "check_values_to_be_of_type"
MATCH_REGEX = "check_values_to_match_regex"
NOT_MATCH_REGEX = "check_values_to_not_match_regex"
STRFTIME_FORMAT = "check_values_to_match_strftime_format"
DISTINCT_COUNT_BETWEEN = "check_unique_value_count_to_be_between"

RULE_NAMES = (
    NOT_NULL, UNIQUE, IN_SET, LENGTH_EQUAL, LENGTH_BETWEEN, BETWEEN, GREATER_THAN, GREATER_EQUAL,
    LESS_THAN, LESS_EQUAL, OF_TYPE, MATCH_REGEX, NOT_MATCH_REGEX, STRFTIME_FORMAT, DISTINCT_COUNT_BETWEEN,
)

COLUMN_LEVEL = (OF_TYPE, DISTINCT_COUNT_BETWEEN)

# Parameters each rule needs in add_info.
REQUIRED_PARAMETERS = {
    IN_SET: ("value_set",),
    LENGTH_EQUAL: ("value",),
    MATCH_REGEX: ("regex",),
    NOT_MATCH_REGEX: ("regex",),
    STRFTIME_FORMAT: ("format",),
    OF_TYPE: ("type",),
    GREATER_THAN: ("min_value",),
    GREATER_EQUAL: ("min_value",),
    LESS_THAN: ("max_value",),
    LESS_EQUAL: ("max_value",),
}


OwnRule = Callable[[dict[str, Any]], Column]
DEFAULT_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


@dataclass(frozen=True)
class Rule:
    column: str
    seq: int
    name: str
    dimension: str
    params: dict[str, Any] = field(default_factory=dict, hash=False, compare=False)
    own: OwnRule | None = None

    @property
    def rule_id(self) -> str:
        return f"{self.column}:{self.seq}"

    @property
    def row_level(self) -> bool:
        return self.name not in COLUMN_LEVEL


def parse_add_info(text: str | None, raw_backslashes: bool = False) -> dict[str, Any]:
    """Strict JSON by default; ``raw_backslashes`` reads files whose regexes
    were written with single backslashes."""
    if text is None or text.strip() == "":
        return {}
    if raw_backslashes:
        text = text.replace("\\", "\\\\")
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError(f"add_info is not a JSON object: {text!r}")
    return value


def missing_parameters(name: str, params: dict[str, Any]) -> list[str]:
    """Required parameters of rule ``name`` that ``params`` lacks (or holds as null)."""
    return [p for p in REQUIRED_PARAMETERS.get(name, ()) if params.get(p) is None]


def rules_from_rows(rows: Iterable[Any], raw_backslashes: bool = False, own: Mapping[str, OwnRule] | None = None) -> list[Rule]:
    """Rules from catalogue rows; ``own`` holds the caller's own rules by name.

    Rows with a null rule name configure nothing. A strftime rule without a
    format takes ``DEFAULT_FORMAT``. Any other rule that lacks a required
    parameter cannot be evaluated and is an error, as is an unknown rule name:
    rows must not reach silver unchecked.
    """
    own, out = own or {}, []
    for r in rows:
        if r["rule_name"] is None:
            continue
        if r["rule_name"] not in RULE_NAMES and r["rule_name"] not in own:
            raise ValueError(f"unknown rule {r['rule_name']!r} on {r['column_name']}")
        params = parse_add_info(r["add_info"], raw_backslashes)
        if r["rule_name"] == STRFTIME_FORMAT and params.get("format") is None:
            params = {**params, "format": DEFAULT_FORMAT}
        missing = missing_parameters(r["rule_name"], params)
        if missing:
            raise ValueError(f"rule {r['column_name']}:{r['rule_seq']} ({r['rule_name']}) lacks {missing}")
        out.append(Rule(r["column_name"], int(r["rule_seq"]), r["rule_name"], r["rule_dimension"], params, own.get(r["rule_name"])))
    return sorted(out, key=lambda x: (x.column, x.seq))


def rules_from_suite_file(text: str, raw_backslashes: bool = False) -> list[Rule]:
    """Rules from a per-table rule file: a JSON object whose ``columns`` list
    holds ``column_name`` and ``dq_rule(s)`` (a list of rules, or null for a
    column without rules). ``rule_seq`` is the rule's position in its list.

    Strict JSON by default; ``raw_backslashes`` reads files whose regexes were
    written with single backslashes.
    """
    if raw_backslashes:
        text = text.replace("\\", "\\\\")
    doc = json.loads(text)
    rows = []
    for col in doc.get("columns") or []:
        for seq, rule in enumerate(col.get("dq_rule(s)") or [], start=1):
            rows.append(
                {
                    "column_name": col["column_name"],
                    "rule_seq": seq,
                    "rule_name": rule.get("rule_name"),
                    "rule_dimension": rule.get("rule_dimension"),
                    "add_info": json.dumps(rule.get("add_info") or {}),
                }
            )
    return rules_from_rows(rows)


def load_suite(rule_catalog: DataFrame, suite_name: str) -> list[Rule]:
    """Read one table's rule suite (a few metadata rows) from the catalogue."""
    rows = rule_catalog.where(F.col("suite_name") == suite_name).collect()
    return rules_from_rows(r.asDict() for r in rows)


def _bound(params: dict[str, Any], name: str) -> Any:
    return params.get(name)


def _literal_for(value: Any, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType) and not isinstance(value, str):
        return F.lit(json.dumps(value))
    return F.lit(value)


def passes(rule: Rule, col: Column, data_type: T.DataType) -> Column:
    """Pass condition of a row-level rule on a non-null value."""
    p = rule.params
    name = rule.name
    if name == IN_SET:
        values = [v for v in p.get("value_set") or [] if v is not None]
        if not values:
            return F.lit(False)
        return col.isin([_literal_for(v, data_type) for v in values])
    if name in (LENGTH_EQUAL, LENGTH_BETWEEN):
        length = F.char_length(col.cast("string"))
        if name == LENGTH_EQUAL:
            return length == F.lit(int(p["value"]))
        lo, hi = _bound(p, "min_value"), _bound(p, "max_value")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (length >= F.lit(lo))
        if hi is not None:
            cond = cond & (length <= F.lit(hi))
        return cond
    if name == BETWEEN:
        lo, hi = _bound(p, "min_value"), _bound(p, "max_value")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        if hi is not None:
            cond = cond & (col <= F.lit(hi))
        return cond
    if name == GREATER_THAN:
        return col > F.lit(p["min_value"])
    if name == GREATER_EQUAL:
        return col >= F.lit(p["min_value"])
    if name == LESS_THAN:
        return col < F.lit(p["max_value"])
    if name == LESS_EQUAL:
        return col <= F.lit(p["max_value"])
    if name == MATCH_REGEX:
        return col.cast("string").rlike(p["regex"])
    if name == NOT_MATCH_REGEX:
        return ~col.cast("string").rlike(p["regex"])
    if name == STRFTIME_FORMAT:
        return matches_strftime(col.cast("string"), p["format"])
    raise ValueError(f"{name} is not a row-local rule")


def violation(rule: Rule, col: Column, data_type: T.DataType) -> Column:
    """Never-null violation flag of a row-local rule (not uniqueness)."""
    if rule.name == NOT_NULL:
        return col.isNull()
    return col.isNotNull() & ~F.coalesce(passes(rule, col, data_type), F.lit(False))


def type_name(data_type: T.DataType) -> str:
    """Spark's class name of a type: ``IntegerType``, ``LongType``, ..."""
    return type(data_type).__name__


def flag_column(i: int) -> str:
    return f"__violates_{i}"


def flag_violations(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = (), key: str | None = None) -> DataFrame:
    """Add one boolean violation column per row-level rule (``__violates_<i>``,
    ``i`` the rule's position in ``rules``); column-level rules get none.

    Uniqueness is counted within ``group_by`` (for example each batch).

    That of ``key`` is counted where later windows over the key need its rows, so that they
    move once. Only for a column with few rows of each value, as after deduplication, and no nulls.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for r in rules:
        if r.column not in types:
            raise ValueError(f"rule {r.rule_id}: column {r.column!r} is not in the table")
    out = df
    unique_cols = sorted({r.column for r in rules if r.name == UNIQUE} - {key})
    for c in unique_cols:
        marker = f"__repeated_{c}"
        repeated = (
            df.where(F.col(c).isNotNull())
            .groupBy(*group_by, c)
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1)
            .select(*group_by, c, F.lit(True).alias(marker))
        )
        out = out.join(repeated, on=[*group_by, c], how="left")
    flags = {}
    for i, r in enumerate(rules):
        if not r.row_level:
            continue
        if r.own is not None:
            flags[flag_column(i)] = F.coalesce(r.own(r.params), F.lit(False))
        elif r.name == UNIQUE and r.column == key:
            same_group = Window.partitionBy(key).orderBy(*group_by).rangeBetween(Window.currentRow, Window.currentRow)
            flags[flag_column(i)] = F.count(F.lit(1)).over(same_group) > 1
        elif r.name == UNIQUE:
            flags[flag_column(i)] = F.coalesce(F.col(f"__repeated_{r.column}"), F.lit(False))
        else:
            flags[flag_column(i)] = violation(r, F.col(r.column), types[r.column])
    out = out.withColumns(flags)
    return out.drop(*[f"__repeated_{c}" for c in unique_cols]).select(*df.columns, *flags.keys())


def any_violation(rules: Sequence[Rule]) -> Column:
    cols = [F.col(flag_column(i)) for i, r in enumerate(rules) if r.row_level]
    if not cols:
        return F.lit(False)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def flag_names(rules: Sequence[Rule]) -> list[str]:
    return [flag_column(i) for i, r in enumerate(rules) if r.row_level]
