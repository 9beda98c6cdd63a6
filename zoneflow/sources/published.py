"""Tables that change in one step, part by part.

A published table is a folder with data and numbered *listings*. A listing is one
small file that names the current folder of each part of the table and the loads
merged into it. A write puts its rows into new folders and then adds the next listing;
readers take the latest one. So a write that stops anywhere leaves the table as it
was, parts without changes keep their files, and rows and the record of
loads never disagree. One writer per table is assumed; a second one gets an error.

Folders that a run made itself are removed once they are neither in the current
listing nor in the one before, which running readers may still use. What
earlier runs left is never removed here; ``superseded`` names it for whoever
looks after the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTINGS, DRAFT, PART, WHOLE = "listings", "write-", "__part", "all"


def count_rows(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the rows it wrote, counted during the write."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0) or 0)


@dataclass
class Listing:
    """``parts`` maps a part's name to its folder and size in bytes, ``ranges`` is how many ranges the
    caller cut the keys into; ``loads`` are merged, ``refused`` ones could not be."""

    number: int = 0
    ranges: int = 1
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)
    loads: list[int] = field(default_factory=list)
    refused: list[int] = field(default_factory=list)


class PublishedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._made: set[str] = set()  # folders of parts that this object wrote

    def _place(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        fs, place = self._place(path)
        return [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []

    def listings(self, last: int = 2) -> list[Listing]:
        """The latest listings, newest first."""
        found = []
        for name in sorted((n for n in self._names(f"{self.path}/{LISTINGS}") if n.endswith(".json")), reverse=True)[:last]:
            fs, place = self._place(f"{self.path}/{LISTINGS}/{name}")
            stream = fs.open(place)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            found.append(Listing(**json.loads(text)))
        return found

    def current(self) -> Listing | None:
        return next(iter(self.listings(1)), None)

    def read(self, schema: T.StructType | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts; other parts' files are not opened."""
        listing = self.current() or Listing()
        folders = [f"{self.path}/{folder}" for name, (folder, _) in listing.parts.items() if parts is None or name in parts]
        if not folders and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def publish(self, df: DataFrame | None, part: Column | None = None, replaces: Collection[str] | None = None,
                ranges: int = 1, loads: Collection[int] = (), refused: Collection[int] = ()) -> int:
        """Make ``df`` the rows of the parts ``replaces`` (None: of the whole table); return the rows written.

        ``part`` names the part of each row; without it the table is a single part. A part
        that is replaced and gets no row is gone. ``df`` may read the table itself. With
        ``df`` None only the record of loads changes.
        """
        before = self.current() or Listing()
        after = Listing(before.number + 1, ranges, dict(before.parts), sorted(loads), sorted(refused))
        rows = 0
        if df is not None:
            after.parts = {} if replaces is None else {n: p for n, p in before.parts.items() if n not in replaces}
            target = f"{DRAFT}{after.number:010d}-{uuid.uuid4().hex[:8]}"
            if part is None:
                rows = count_rows(df, lambda d: d.write.parquet(f"{self.path}/{target}"))
                written = {WHOLE: target}
            else:
                dealt = df.withColumn(PART, part).hint("rebalance", PART)
                rows = count_rows(dealt, lambda d: d.write.partitionBy(PART).parquet(f"{self.path}/{target}"))
                folders = [n for n in self._names(f"{self.path}/{target}") if n.startswith(f"{PART}=")]
                written = {unquote(n.removeprefix(f"{PART}=")): f"{target}/{n}" for n in folders}
            for name, folder in written.items():
                fs, place = self._place(f"{self.path}/{folder}")
                after.parts[name] = (folder, fs.getContentSummary(place).getLength())
            self._made |= set(written.values())
        self._add(after)
        self._tidy(before, after)
        return rows

    def _add(self, listing: Listing) -> None:
        """Put the listing in place by renaming a complete file, so that no reader sees half of it."""
        target = f"{self.path}/{LISTINGS}/{listing.number:010d}.json"
        fs, draft = self._place(f"{target}.{uuid.uuid4().hex[:8]}")
        out = fs.create(draft)
        try:
            out.write(bytearray(json.dumps(asdict(listing)).encode()))
        finally:
            out.close()
        place = self._place(target)[1]
        if fs.exists(place) or not fs.rename(draft, place):
            raise RuntimeError(f"another writer has changed {self.path}")

    def _tidy(self, *listings: Listing) -> None:
        used = {folder for listing in listings for folder, _ in listing.parts.values()}
        for folder in sorted(self._made - used):
            fs, place = self._place(f"{self.path}/{folder}")
            fs.delete(place, True)
            self._made.discard(folder)

    def superseded(self) -> list[str]:
        """Folders of parts that neither the current listing nor the one before names. Ask while no write runs."""
        used = {folder for listing in self.listings(2) for folder, _ in listing.parts.values()}
        found = []
        for write in (n for n in self._names(self.path) if n.startswith(DRAFT)):
            parts = [f"{write}/{n}" for n in self._names(f"{self.path}/{write}") if n.startswith(f"{PART}=")]
            found += [folder for folder in parts or [write] if folder not in used]
        return sorted(f"{self.path}/{folder}" for folder in found)
