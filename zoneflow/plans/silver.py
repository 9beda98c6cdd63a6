"""Silver: a table's current rows, merged only where its keys live.

Rows lie in parts: the caller's partitions, or ranges of the keys' hashes. A
merge reads and writes the parts that hold its keys and leaves the files of
all others alone. Ranges double in number as silver grows, so a part
keeps its size while the share that a small load touches shrinks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.fingerprint import FINGERPRINT, row_fingerprint
from zoneflow.operators.conform import BATCH
from zoneflow.operators.dictionary import TableSpec
from zoneflow.operators.merge import upsert_by_fingerprint
from zoneflow.operators.replay import loads_with_repeated_keys, replay
from zoneflow.sources.published import Listing, PublishedTable

RANGE_BYTES = 2**30
MOST_RANGES = 2**14


def same_keys(keys: Collection[str], prefix: str) -> Column:
    """Keys equal those of the other side, which bear ``prefix``; two nulls are equal."""
    return reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys))


def having_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose key is in ``keys`` (``left_anti``: is not)."""
    names = keys.columns
    return df.join(keys.select(*(F.col(k).alias(f"__key_{k}") for k in names)), same_keys(names, "__key_"), how)


class Silver:
    """The silver table of ``spec`` in ``table``; ``keys`` are its key columns, or the fingerprint.

    ``range_bytes`` is the size that ranges of keys should have.
    """

    def __init__(self, table: PublishedTable, spec: TableSpec, schema: T.StructType, range_bytes: int | None = None):
        self.range_bytes = range_bytes or RANGE_BYTES
        self.table, self.schema, self.partition_by = table, schema, list(spec.partition_by)
        self.keyless, self.keys = not spec.keys, spec.keys or [FINGERPRINT]

    def part(self, ranges: int) -> Column:
        """The name of the part in which a row lies."""
        if self.partition_by:
            return F.to_json(F.struct(*self.partition_by), {"timeZone": "UTC"})
        if ranges == 1:
            return F.lit("0")
        # as text, so that a key keeps its range when its type widens
        spread = F.xxhash64(*(F.col(k).cast("string") for k in self.keys))
        return F.shiftrightunsigned(spread, 64 - (ranges.bit_length() - 1)).cast("string")

    def _parts_of(self, rows: DataFrame, ranges: int) -> set[str]:
        """Names of the parts that hold ``rows``: as many at most as there are parts."""
        if not self.partition_by and ranges == 1:
            return {"0"}
        return {r[0] for r in rows.select(self.part(ranges)).distinct().collect()}

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows; with ``keys``, those with one of these keys, read from the parts that may hold them."""
        if keys is None:
            return self.table.read(self.schema)
        listing = self.table.current() or Listing()
        parts = None if self.partition_by else self._parts_of(keys, listing.ranges)
        return having_keys(self.table.read(self.schema, parts), keys)

    def loads(self) -> tuple[set[int], set[int]]:
        """The loads that have been merged, and those refused because they stage a key twice."""
        listing = self.table.current() or Listing()
        return set(listing.loads), set(listing.refused)

    def _ranges(self, listing: Listing) -> int:
        """As many ranges as there are, or more once they have outgrown their size twice."""
        size = sum(size for _, size in listing.parts.values())
        if self.partition_by or size <= 2 * self.range_bytes * listing.ranges:
            return listing.ranges
        return min(1 << (size // self.range_bytes).bit_length(), MOST_RANGES)

    def replace(self, keys: DataFrame | None, rows: DataFrame, loads: Collection[int], refused: Collection[int]) -> int:
        """Put ``rows`` in place of the rows that have one of ``keys`` (None: of all rows), and record the loads.

        Returns how many rows were written, with those that share a part with them.

        In a table without key columns, rows whose content stays there already are left out.
        """
        listing = self.table.current() or Listing()
        ranges = self._ranges(listing)
        rows = rows.select(*self.schema.fieldNames())
        touched = None
        if keys is not None:
            if ranges == listing.ranges:
                held = self.rows(keys) if self.partition_by else keys
                touched = self._parts_of(rows, ranges) | self._parts_of(held, ranges)
            kept = having_keys(self.table.read(self.schema, touched), keys, "left_anti")
            rows = upsert_by_fingerprint(kept, rows) if self.keyless else kept.unionByName(rows)
        return self.table.publish(rows, self.part(ranges), touched, ranges, loads, refused)

    def merge(self, keys: DataFrame, rows: DataFrame, changes: int, loads: Collection[int], refused: Collection[int]) -> None:
        """``replace`` if there are any ``changes``, else only ``record``."""
        if changes:
            self.replace(keys, rows, loads, refused)
        else:
            self.record(loads, refused)

    def record(self, loads: Collection[int], refused: Collection[int]) -> None:
        """Record the loads where no row has changed."""
        if (set(loads), set(refused)) != self.loads():
            self.table.publish(None, ranges=(self.table.current() or Listing()).ranges, loads=loads, refused=refused)

    def restate(self, history: Callable[[DataFrame | None], DataFrame], keys: DataFrame, without: Collection[int] = (), renewed: Collection[int] = ()) -> int:
        """Bring the rows of ``keys`` to what a run of all loads in order gives; return how many keys change.

        ``history(keys)`` gives the clean rows of every load, of some keys or of all (None). Loads in
        ``without`` no longer count; those in ``renewed`` are new or have other clean rows than before.
        A load that holds one of the keys twice, or was refused and is renewed, may now fail or
        pass, which decides on all its rows: then all of silver is worked out anew.
        """
        loads, refused = self.loads()
        tried = sorted((loads | refused | set(renewed)) - set(without))
        columns = [c for c in self.schema.fieldNames() if c not in (FINGERPRINT, BATCH)]
        names = [] if self.keyless else self.keys
        of = lambda rows, wanted: rows.where(F.col(BATCH).isin([str(load) for load in wanted]))
        clean = of(history(keys), tried)
        whole = bool(refused & set(renewed) or loads_with_repeated_keys(clean, names))
        doubtful = []
        if whole:
            clean = of(history(None), tried)
            doubtful = loads_with_repeated_keys(clean, names)
        else:
            clean = of(clean, set(tried) - refused)
        rows, failed = replay(clean, names, columns, doubtful)
        refused = set(failed) if whole else refused & set(tried)
        new = self.keyed(rows).select(*self.schema.fieldNames()).checkpoint()
        old = self.rows(None if whole else keys)
        changed = new.exceptAll(old).unionByName(old.exceptAll(new)).select(*self.keys).distinct().checkpoint()
        count = changed.count()
        if count:
            self.replace(changed, having_keys(new, changed), set(tried) - refused, refused)
        else:
            self.record(set(tried) - refused, refused)
        return count

    def rebuild(self, clean: DataFrame) -> int:
        """Put what the loads merged so far give from their rows in ``clean`` in place of all rows; return how many.

        The old rows are not read, so they may have other types.
        """
        tried = set.union(*self.loads())
        columns = [c for c in self.schema.fieldNames() if c not in (FINGERPRINT, BATCH)]
        names = [] if self.keyless else self.keys
        rows, failed = replay(clean, names, columns, loads_with_repeated_keys(clean, names))
        return self.replace(None, self.keyed(rows), tried - set(failed), failed)

    def keyed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the fingerprint if the table has no key columns."""
        return row_fingerprint(rows, [c for c in self.schema.fieldNames() if c not in (FINGERPRINT, BATCH)]) if self.keyless else rows
