"""References between tables that have no foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphaned_values(referring: DataFrame, column: str, target: DataFrame, landed: DataFrame, typed: Column) -> DataFrame:
    """Values of ``referring``'s ``column`` that ``target``, with the same column, lacks.

    Returns ``value``, ``rows`` (the referring rows that hold it) and ``landed``:
    whether any row of ``landed``, read by ``typed``, has the value. Nulls refer
    to nothing. All three sides are counted together, and a frequent value before rows move.
    """
    side = lambda df, value, rows, held, landed: df.select(
        value.cast("long").alias("value"), F.lit(rows).alias("rows"), F.lit(held).alias("held"), F.lit(landed).alias("landed")
    )
    sides = (
        side(referring, F.col(column), 1, False, False)
        .unionByName(side(target, F.col(column), 0, True, False))
        .unionByName(side(landed, typed, 0, False, True))
    )
    values = sides.where("value IS NOT NULL").groupBy("value")
    found = values.agg(F.sum("rows").alias("rows"), F.bool_or("held").alias("held"), F.bool_or("landed").alias("landed"))
    return found.where("rows > 0 AND NOT held").select("value", "rows", "landed")
