"""Small helpers on column names shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def keep_except(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` other than ``names``, compared as Spark compares them.

    Operators add their result columns to the input's; an input column that
    bears a result's name gives way to the result.
    """
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def schema_with(df: DataFrame, *added: T.StructField) -> T.StructType:
    """The schema of ``df`` without columns named as ``added``, then ``added``."""
    kept = {c.lower() for c in keep_except(df, *(f.name for f in added))}
    return T.StructType([*(f for f in df.schema.fields if f.name.lower() in kept), *added])
