"""Joining rows with what was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(versions: DataFrame, key: str, since: str, order: str) -> DataFrame:
    """``versions`` with ``valid_until``, the time at which the key's next version begins (null: none).

    Of versions of a key that begin at the same time, the one with the greatest ``order`` counts.
    Versions without a key or a time never apply and are left out.
    """
    ranked = Window.partitionBy(key, since).orderBy(F.col(order).desc())
    dated = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    single = dated.withColumn("__rank", F.row_number().over(ranked)).where("__rank = 1").drop("__rank")
    return single.withColumn("valid_until", F.lead(since).over(Window.partitionBy(key).orderBy(since)))


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: str) -> DataFrame:
    """Each of ``rows`` with the version of its ``key`` that was valid at its time ``at``; with nulls if there is none.

    ``versions`` has the columns ``key``, ``since``, ``order`` and those to add. Their times are
    first turned into spans that don't overlap. So the join is on equality of the key, finds one
    version at most, and Spark can split a frequent key's rows over several tasks.
    """
    spans = validity(versions, key, since, order)
    added = [c for c in versions.columns if c not in (key, since, order)]
    names = {c: f"__version_{c}" for c in spans.columns}
    spans = spans.withColumnsRenamed(names)
    ends = F.col(names["valid_until"])
    valid = (F.col(at) >= F.col(names[since])) & (ends.isNull() | (F.col(at) < ends))
    joined = rows.join(spans, (F.col(key) == F.col(names[key])) & valid, "left")
    return joined.select(*rows.columns, *(F.col(names[c]).alias(c) for c in added))
