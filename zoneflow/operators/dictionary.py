"""The data dictionary: which columns a table has, their order, types and keys.

The dictionary has one row per source column (``TableName, ColumnName,
ColumnOrdinal, ColumnDataType, ColumnPK``) and the type map translates each
source type name into a Spark DDL type. :func:`resolve_dictionary` joins the
two for the whole catalogue as a DataFrame; :func:`table_spec` reads one
table's (small) slice of that result into a :class:`TableSpec`, which the
other operators use to select, order and type columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import parse_type, trim_ascii

KEY_MARK = "X"


def resolve_dictionary(dictionary: DataFrame, type_map: DataFrame) -> DataFrame:
    """One typed, ordered column description per dictionary row.

    ``ordinal`` is ``ColumnOrdinal`` read as an integer (trimmed; null if it is
    not one), so ``"2"`` sorts before ``"10"``. ``spark_type`` is null when the
    type map has no entry for ``ColumnDataType``; such rows are kept so that
    callers can report them.
    """
    ordinal_text = trim_ascii(F.col("ColumnOrdinal").cast("string"))
    types = type_map.select(F.col("source_type").alias("_source_type"), F.col("spark_type"))
    return (
        dictionary.join(types, F.col("ColumnDataType") == F.col("_source_type"), "left")
        .select(
            F.col("TableName").alias("table_name"),
            F.col("ColumnName").alias("column_name"),
            F.when(ordinal_text.rlike(r"^[+-]?[0-9]+$"), ordinal_text.try_cast("int")).alias("ordinal"),
            F.col("ColumnDataType").alias("source_type"),
            F.col("spark_type"),
            F.coalesce(F.col("ColumnPK") == F.lit(KEY_MARK), F.lit(False)).alias("is_key"),
        )
    )


def read_dictionary_json(spark, path: str) -> DataFrame:
    """A data dictionary kept as multi-line JSON records."""
    return spark.read.option("multiLine", True).json(path).select(
        *[F.col(c).cast("string").alias(c) for c in ("TableName", "ColumnName", "ColumnOrdinal", "ColumnDataType", "ColumnPK")]
    )


def read_type_map_json(spark, path: str) -> DataFrame:
    """A type map kept as one flat JSON object ``{"source type": "spark type"}``,
    as rows of ``(source_type, spark_type)``."""
    wide = spark.read.option("multiLine", True).json(path)
    return wide.unpivot([], wide.columns, "source_type", "spark_type")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    ordinal: int | None
    source_type: str
    spark_type: str | None
    is_key: bool

    @property
    def data_type(self) -> T.DataType:
        if self.spark_type is None:
            raise ValueError(f"column {self.name}: source type {self.source_type!r} has no type mapping")
        return parse_type(self.spark_type)


@dataclass(frozen=True)
class TableSpec:
    """A table's dictionary columns in ordinal order, with keys and layout."""

    name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    @property
    def schema(self) -> T.StructType:
        """Typed schema of the dictionary columns; every field nullable."""
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def types(self) -> dict[str, T.DataType]:
        return {c.name: c.data_type for c in self.columns}

    def with_partitioning(self, partition_by: Sequence[str]) -> TableSpec:
        return TableSpec(self.name, self.columns, tuple(partition_by))


def spec_from_rows(rows, table: str, partition_by: Sequence[str] = ()) -> TableSpec:
    """Build a table's spec from resolved dictionary rows (already on the driver)."""
    rows = [r for r in rows if r["table_name"] == table]
    if not rows:
        raise ValueError(f"table {table!r} is not in the data dictionary")
    bad = [r["column_name"] for r in rows if r["ordinal"] is None]
    if bad:
        raise ValueError(f"table {table!r}: ordinal is not an integer for {bad}")
    cols = sorted(
        (ColumnSpec(r["column_name"], r["ordinal"], r["source_type"], r["spark_type"], bool(r["is_key"])) for r in rows),
        key=lambda c: (c.ordinal, c.name),
    )
    return TableSpec(table, tuple(cols), tuple(partition_by))


def table_spec(resolved: DataFrame, table: str, partition_by: Sequence[str] = ()) -> TableSpec:
    """Read one table's column descriptions (a few dozen metadata rows).

    Raises when the table is unknown or an ordinal is not an integer.
    """
    return spec_from_rows(resolved.where(F.col("table_name") == table).collect(), table, partition_by)


def dictionary_tables(dictionary: DataFrame) -> list[str]:
    """Distinct table names of the dictionary (metadata, a handful of rows)."""
    return sorted(r[0] for r in dictionary.select("TableName").distinct().collect())


def project_dictionary(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep exactly the dictionary's columns, in ordinal order.

    A listed column missing from ``df`` is an error.
    """
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"table {spec.name!r}: dictionary columns missing from the data: {missing}")
    return df.select(*spec.column_names)
