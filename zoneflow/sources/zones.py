"""Zone storage: one Parquet dataset per table and zone under a root folder.

Layout: ``<root>/<zone>/<table>``. Writes follow what each zone needs:

* ``overwrite`` replaces the whole table (temp, stage);
* ``replace_batch`` replaces one ``batchID`` partition and leaves the others
  (bronze, error): a retried load replaces its own rows instead of adding a
  second copy; ``replace_batches`` does so for many loads at once;
* ``create_if_absent`` writes only when the table does not exist yet;
* ``published`` tables change in one step, part by part (silver and the audit
  tables; see :mod:`zoneflow.sources.published`).

Reads always apply the declared schema, so an empty or partitioned table reads
back with the same columns and types.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.sources.published import DRAFT, LISTINGS, PublishedTable, count_rows

BATCH = "batchID"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only when none is configured, as in local runs, a new
    local folder is taken and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="zoneflow-checkpoints-")
        warnings.warn(
            "spark.checkpoint.dir is not set; using a local folder. Set it to shared storage on a cluster.",
            stacklevel=2,
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's zone tables under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _is_absent(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(err))


class Zones:
    """Tables of every zone under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._published: dict[str, PublishedTable] = {}

    def _file_system(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def published(self, zone: str, table: str) -> PublishedTable:
        path = self.path(zone, table)
        return self._published.setdefault(path, PublishedTable(self.spark, path))

    def path(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def exists(self, zone: str, table: str) -> bool:
        """True when the table can be read (a file-system lookup, no job);
        errors other than absence propagate."""
        fs, place = self._file_system(self.path(zone, table))
        # the first write of a published table may have stopped before its listing
        return fs.exists(place) and any(not f.getPath().getName().startswith(DRAFT) for f in fs.listStatus(place))

    def folders(self, zone: str, table: str) -> list[str]:
        """Names of what lies directly in a table's folder; none if it is absent."""
        fs, place = self._file_system(self.path(zone, table))
        return [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []

    def read(self, zone: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema``, an absent table reads as empty."""
        if self.exists(zone, f"{table}/{LISTINGS}"):
            return self.published(zone, table).read(schema)
        reader, place = self.spark.read.format(self.fmt), self.path(zone, table)
        if schema is None:
            return reader.load(place)
        if not self.exists(zone, table):
            return self.spark.createDataFrame([], schema)
        try:
            df = reader.schema(schema).load(place)
        except AnalysisException as err:
            if not _is_absent(err):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def read_batch(self, zone: str, table: str, schema: T.StructType, batch_id: str) -> DataFrame:
        return self.read(zone, table, schema).where(F.col(BATCH) == F.lit(str(batch_id)))

    def overwrite(self, df: DataFrame, zone: str, table: str, partition_by: Sequence[str] = ()) -> int:
        return count_rows(
            df,
            lambda d: d.write.mode("overwrite").partitionBy(*partition_by).format(self.fmt).save(self.path(zone, table)),
        )

    def append(self, df: DataFrame, zone: str, table: str, partition_by: Sequence[str] = ()) -> int:
        return count_rows(
            df, lambda d: d.write.mode("append").partitionBy(*partition_by).format(self.fmt).save(self.path(zone, table))
        )

    def replace_batch(self, df: DataFrame, zone: str, table: str, batch_id: str) -> int:
        """Replace the ``batchID=<batch_id>`` partition with ``df``'s rows."""
        target = f"{self.path(zone, table)}/{BATCH}={batch_id}"
        body = df.drop(BATCH)
        return count_rows(body, lambda d: d.write.mode("overwrite").format(self.fmt).save(target))

    def replace_batches(self, df: DataFrame, zone: str, table: str, batches: Sequence[str]) -> None:
        """Replace many ``batchID`` partitions with ``df``'s rows in one write; those without rows become empty."""
        there = set(self.folders(zone, table))
        earlier = [batch for batch in batches if f"{BATCH}={batch}" in there]
        target = df.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        target.partitionBy(BATCH).format(self.fmt).save(self.path(zone, table))
        filled = {r[0] for r in df.select(BATCH).distinct().collect()} if earlier else set()  # one for each load
        for batch in earlier:
            if batch not in filled:
                self.replace_batch(df.limit(0), zone, table, batch)

    def create_if_absent(self, df: DataFrame, zone: str, table: str, partition_by: Sequence[str] = ()) -> bool:
        """Write ``df`` only when the table does not exist. Returns True when created."""
        if self.exists(zone, table):
            return False
        df.write.mode("ignore").partitionBy(*partition_by).format(self.fmt).save(self.path(zone, table))
        return True
