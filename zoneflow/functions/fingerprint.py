"""Row fingerprints for tables without key columns.

``row_sha2`` identifies a row by content. Each value is encoded as ``n`` for
null, else ``v``, its length in code points, ``:`` and its text, and the
encodings are concatenated, so no two different rows share an input string:
``("a", null)`` and ``(null, "a")`` differ. ``row_sha2_legacy`` is the older
formula: the non-null values joined by ``||``, which collides on such rows and
is kept only to compare with tables fingerprinted that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINGERPRINT = "row_sha2"
LEGACY_FINGERPRINT = "row_sha2_legacy"
LEGACY_SEPARATOR = "||"


def value_text(col: Column, data_type: T.DataType) -> Column:
    """A stable text form of a value for hashing.

    Timestamps use epoch microseconds so that the hash does not depend on the
    session time zone; other types use Spark's cast to string.
    """
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(data_type, T.BinaryType):
        return F.hex(col)
    if isinstance(data_type, (T.MapType,)):
        raise ValueError("map columns cannot be fingerprinted")
    return col.cast("string")


def fingerprint_expr(columns: Sequence[tuple[str, T.DataType]]) -> Column:
    """Unambiguous SHA-256 over ``columns`` (name, type) in order."""
    parts = []
    for name, dtype in columns:
        text = value_text(F.col(name), dtype)
        parts.append(
            F.when(text.isNull(), F.lit("n")).otherwise(
                F.concat(F.lit("v"), F.char_length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.sha2(F.concat(*parts), 256)


def legacy_fingerprint_expr(columns: Sequence[tuple[str, T.DataType]]) -> Column:
    """SHA-256 of the non-null values joined by ``||``; may collide."""
    texts = [value_text(F.col(name), dtype) for name, dtype in columns]
    return F.sha2(F.concat_ws(LEGACY_SEPARATOR, *texts), 256)


def _typed(df: DataFrame, columns: Sequence[str] | None, exclude: Sequence[str]) -> list[tuple[str, T.DataType]]:
    names = list(columns) if columns is not None else [c for c in df.columns if c not in exclude]
    types = {f.name: f.dataType for f in df.schema.fields}
    return [(c, types[c]) for c in names]


def row_fingerprint(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    name: str = FINGERPRINT,
    exclude: Sequence[str] = (FINGERPRINT, LEGACY_FINGERPRINT, "batchID"),
) -> DataFrame:
    """Add a content fingerprint column over ``columns`` (default: all but ``exclude``)."""
    cols = _typed(df, columns, exclude)
    expr = fingerprint_expr(cols) if exact else legacy_fingerprint_expr(cols)
    return df.withColumn(name, expr)
