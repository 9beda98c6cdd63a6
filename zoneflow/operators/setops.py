"""Bag differences on chosen columns.

``a - b`` keeps ``max(m - n, 0)`` copies of a row present ``m`` times in ``a``
and ``n`` times in ``b``; two nulls compare equal. Spark plans ``exceptAll``
as one aggregate over the union of both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bag_difference(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = list(columns)
    for f in a.select(*cols).schema.fields:
        if isinstance(f.dataType, T.MapType):
            raise ValueError(f"column {f.name!r} is a map; maps cannot be compared")
    return a.select(*cols).exceptAll(b.select(*cols))


def detect_changes(clean: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean rows minus the rows already held: new and edited rows remain.

    Deletions are not detected.
    """
    return bag_difference(clean, current, columns)


def bag_difference_all(a: DataFrame, subtract: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """``a`` minus each frame of ``subtract`` in turn, as bags, in one aggregate.

    Per row, ``(a - b1) - b2`` keeps ``max(max(m - n1, 0) - n2, 0)`` copies,
    which always equals ``max(m - n1 - n2, 0)``; so one signed count per
    distinct row replaces a chain of ``exceptAll`` (one shuffle instead of
    one per frame). Two nulls compare equal.
    """
    cols = list(columns)
    for f in a.select(*cols).schema.fields:
        if isinstance(f.dataType, T.MapType):
            raise ValueError(f"column {f.name!r} is a map; maps cannot be compared")
    signed = a.select(*cols, F.lit(1).alias("__sign"))
    for b in subtract:
        signed = signed.unionByName(b.select(*cols, F.lit(-1).alias("__sign")))
    kept = signed.groupBy(*cols).agg(F.sum("__sign").alias("__n")).where(F.col("__n") > 0)
    return kept.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("__n").cast("int"))).alias("__copy")).drop(
        "__copy"
    )
