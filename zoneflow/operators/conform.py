"""Conforming a landed batch: fill, type, stamp and select batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import cast_to_schema
from zoneflow.operators.dictionary import TableSpec

BATCH = "batchID"

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def fill_null_defaults(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Nulls (and NaN) in numeric columns become 0, nulls in strings ``""``.

    Other types (timestamps, dates, booleans) keep their nulls; existing
    blanks stay as they are.
    """
    fills = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fills[f.name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, _NUMERIC):
            fills[f.name] = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(c, F.lit(""))
    return df.withColumns(fills) if fills else df


def fill_landed_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A null in a landed text column becomes ``""`` (done before typing)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns})


def stamp_batch(df: DataFrame, batch_id) -> DataFrame:
    """Add or replace the lineage column ``batchID``."""
    value = batch_id if not isinstance(batch_id, (str, int)) else F.lit(str(batch_id))
    return df.withColumn(BATCH, value)


def filter_batch(df: DataFrame, batch_id: str) -> DataFrame:
    return df.where(F.col(BATCH) == F.lit(str(batch_id)))


def conform(df: DataFrame, spec: TableSpec, batch_col: str | None = "load_id", typed: Mapping[str, Column] | None = None) -> DataFrame:
    """Landed text to a typed bronze row: fill text nulls with ``""``, then cast
    to the dictionary's types, then stamp ``batchID`` from ``batch_col``.

    String columns end with ``""`` for null; other columns with null for null,
    ``""`` or unparseable text. Columns outside the dictionary are kept.
    ``typed``: see :func:`zoneflow.functions.casting.cast_to_schema`.
    """
    filled = fill_landed_text(df, spec.column_names)
    rows = cast_to_schema(filled, spec.types, typed)
    if batch_col is None:
        return rows
    return rows.withColumn(BATCH, F.col(batch_col).cast("string"))
