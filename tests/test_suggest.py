"""Suggested rules equal a plain computation, and a load can use them as they are."""

from collections import Counter

import pytest

from zoneflow.operators.rules import BETWEEN, IN_SET, LENGTH_BETWEEN, NOT_NULL, UNIQUE, flag_column, flag_violations
from zoneflow.plans.history import LOAD, TableHistory
from zoneflow.plans.quality_jobs import suggest_rule_suite
from zoneflow.sources.catalog import SourceCatalog


def plain(suite, rows, types):
    """(suite, column, rule, value_set, min_value, max_value, violating) worked out row by row."""
    out = []
    for column, kind in types.items():
        values = [(r[LOAD], r[column]) for r in rows if r[column] is not None]
        if not values:
            continue
        add = lambda name, n, chosen=None, low=None, high=None, column=column: out.append((suite, column, name, chosen, low, high, n))
        if (empty := len(rows) - len(values)) <= len(rows) / 100:
            add(NOT_NULL, empty)
        kind = kind.simpleString()
        if kind in ("string", "int", "bigint"):
            repeated = sum(n for n in Counter(values).values() if n > 1)
            if repeated <= len(values) / 100:
                add(UNIQUE, repeated)
                continue
            counts = sorted(Counter(v for _, v in values).items(), key=lambda c: (-c[1], c[0]))[:20]
            few = next((k for k in range(1, len(counts) + 1) if sum(n for _, n in counts[:k]) * 100 >= len(values) * 99), None)
            if few:
                add(IN_SET, len(values) - sum(n for _, n in counts[:few]), [str(v) for v in sorted(v for v, _ in counts[:few])])
                continue
        if kind in ("string", "int", "bigint", "double"):
            sizes = sorted(len(v) if kind == "string" else float(v) for _, v in values)
            spare = len(sizes) // 200
            low, high = sizes[spare], sizes[-1 - spare]
            add(LENGTH_BETWEEN if kind == "string" else BETWEEN, sum(s < low or s > high for s in sizes), None, float(low), float(high))
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_all_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    cat, want = SourceCatalog(spark, root), []
    for table in cat.tables():
        rows = TableHistory(cat.table(table), cat.spec(table), []).bronze.collect()
        want += plain(table, rows, cat.spec(table).types)
    assert sorted(map(repr, map(tuple, suggest_rule_suite(spark, root).collect()))) == sorted(map(repr, want))
