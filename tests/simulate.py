"""A plain-Python model of the per-load procedure, used as a brute-force
reference for the Spark jobs on small tables.

It walks the loads one at a time with dictionaries and lists: dedup by raw
key (least row), fill and cast, rule checks per batch, bag differences, and
an upsert into a dict keyed by the cast key.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIMESTAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
ASCII_SPACE = " \t\n\x0b\x0c\r"


def cast(text, spark_type):
    if text is None:
        return None
    if spark_type == "string":
        return text
    if spark_type in ("int", "bigint", "double"):
        t = text.strip(ASCII_SPACE)
        if not NUMBER.match(t):
            return None
        if spark_type == "double":
            return float(t)
        from decimal import Decimal, InvalidOperation

        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
        if abs(d) >= Decimal(10) ** 20:
            return None
        v = int(d)  # truncates toward zero
        lo, hi = RANGES[spark_type]
        return v if lo <= v <= hi else None
    if spark_type == "timestamp":
        if not TIMESTAMP.match(text):
            return None
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            return None
    raise ValueError(spark_type)


def sort_key(row):
    """Least row ordering: nulls first, then values."""
    return tuple((v is not None, v) for v in row)


def violates(rule, value):
    name, p = rule["rule_name"], rule["params"]
    if name == "check_values_to_not_be_null":
        return value is None
    if value is None:
        return False
    if name == "check_values_to_be_in_set":
        return value not in [v for v in p["value_set"] if v is not None]
    if name == "check_value_lengths_to_equal":
        return len(str(value)) != p["value"]
    if name == "check_value_lengths_to_be_between":
        n = len(str(value))
        return (p.get("min_value") is not None and n < p["min_value"]) or (p.get("max_value") is not None and n > p["max_value"])
    if name == "check_values_to_be_between":
        return (p.get("min_value") is not None and value < p["min_value"]) or (p.get("max_value") is not None and value > p["max_value"])
    if name == "check_values_to_be_greater_than":
        return not (value > p["min_value"])
    if name == "check_values_to_be_greater_than_or_equal_to":
        return not (value >= p["min_value"])
    if name == "check_values_to_be_less_than":
        return not (value < p["max_value"])
    if name == "check_values_to_be_less_than_or_equal_to":
        return not (value <= p["max_value"])
    if name == "check_values_to_match_regex":
        return re.search(p["regex"], str(value)) is None
    if name == "check_values_to_not_match_regex":
        return re.search(p["regex"], str(value)) is not None
    raise ValueError(name)


def simulate(landing_rows, columns, types, keys, rules):
    """Per-load outcomes and final silver of a keyed table.

    ``landing_rows``: dicts of landed text plus ``load_id``; ``columns``: the
    dictionary columns in order; ``types``: column -> spark type name;
    ``rules``: dicts with column, rule_name, params.
    Returns (per_load, silver, staged) where silver maps key -> (row, batch).
    """
    by_load = defaultdict(list)
    for r in landing_rows:
        by_load[r["load_id"]].append(r)
    silver: dict = {}
    per_load = {}
    staged_all = []
    row_rules = [r for r in rules if r["rule_name"] not in ("check_values_to_be_of_type", "check_unique_value_count_to_be_between")]
    for load in sorted(by_load):
        rows = by_load[load]
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[k] for k in keys)].append(r)
        kept = [min(g, key=lambda r: sort_key([r[c] for c in [*columns, "load_id"]])) for g in groups.values()]
        typed = []
        for r in kept:
            typed.append(tuple(cast(r[c] if r[c] is not None else "", types[c]) for c in columns))
        counts = defaultdict(Counter)
        for rule in row_rules:
            if rule["rule_name"] == "check_values_to_be_unique":
                i = columns.index(rule["column"])
                counts[rule["column"]] = Counter(t[i] for t in typed if t[i] is not None)
        clean, quarantined = [], 0
        for t in typed:
            bad = False
            for rule in row_rules:
                v = t[columns.index(rule["column"])]
                if rule["rule_name"] == "check_values_to_be_unique":
                    bad |= v is not None and counts[rule["column"]][v] > 1
                else:
                    bad |= violates(rule, v)
            if bad:
                quarantined += 1
            else:
                clean.append(t)
        ki = [columns.index(k) for k in keys]
        current = Counter(row for row, _ in silver.values())
        staged = []
        for t in clean:
            if current[t] > 0:
                current[t] -= 1
            else:
                staged.append(t)
        skeys = [tuple(t[i] for i in ki) for t in staged]
        unchanged = len(clean) - len(staged)
        if len(set(skeys)) == len(skeys):
            for k, t in zip(skeys, staged):
                silver[k] = (t, load)
            staged_all.extend((t, load) for t in staged)
        per_load[load] = dict(
            rows_landed=len(rows), rows_duplicate=len(rows) - len(kept), rows_quarantined=quarantined,
            rows_unchanged=unchanged, rows_staged=len(staged),
        )
    return per_load, silver, staged_all


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
