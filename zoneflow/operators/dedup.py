"""Deduplication.

Keyed tables keep one row per key; the survivor is chosen deterministically,
never by arrival order: the least row comparing all columns left to right
(nulls first, strings by code point), optionally after a version column such
as ``load_id`` (greatest first). Both are one ``groupBy`` with a ``min`` over a
struct of the row, which Spark pre-aggregates before the shuffle: a key held by
a third of all rows, or the single group of null keys, is reduced inside each
task first and never gathered whole into one.

Keyless tables are deduplicated by content through the row fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.fingerprint import FINGERPRINT, row_fingerprint

_ROW = "__row"
_NEG_VERSION = "__neg_version"


def least_row_per_key(df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per ``within + keys`` group: the least row. Null keys form one group."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*within, *keys).agg(F.min(row).alias(_ROW)).select(f"{_ROW}.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "load_id") -> DataFrame:
    """One row per key: greatest ``version``, ties to the least row."""
    cols = df.columns
    row = F.struct((-F.col(version)).alias(_NEG_VERSION), *[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min(row).alias(_ROW)).select(*[F.col(f"{_ROW}.{c}").alias(c) for c in cols])


def dedup_by_key(df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``keys`` (compared as they are) within ``within`` groups."""
    if not keys:
        raise ValueError("dedup_by_key needs at least one key column")
    return least_row_per_key(df, keys, within)


def dedup_by_fingerprint(
    df: DataFrame,
    content: Sequence[str],
    within: Sequence[str] = (),
    first_of: str | None = None,
) -> DataFrame:
    """One row per distinct ``content`` (within ``within`` groups), with ``row_sha2``.

    Columns outside ``content`` and ``within`` take their least value over the
    copies, or are dropped when ``first_of`` names the only one to keep
    (for example the smallest ``load_id`` a content landed in).
    """
    fp = row_fingerprint(df, content)
    others = [c for c in df.columns if c not in content and c not in within]
    if first_of is not None:
        others = [first_of]
    # rows sharing a fingerprint share their content, so any copy's values will do
    grouped = fp.groupBy(*within, FINGERPRINT).agg(
        *[F.first(c).alias(c) for c in content],
        *[F.min(c).alias(c) for c in others],
    )
    return grouped.select(*within, *content, FINGERPRINT, *others)
