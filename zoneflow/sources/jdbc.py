"""Reading database tables in parts, and loading a CSV file into one, through JDBC.

A table is read by several tasks at once, each taking a range of its key. The ranges
are found by counting in the database: the fullest one is halved until there are
enough, so keys may lie close together or far apart. Together they cover every row
once, whatever is added meanwhile; rows without a key belong to the first.

The CSV is read with a declared schema in permissive mode: a field that does
not parse as its type becomes null and its row is kept. Rows are appended to
the target table (created by the first write when absent); the table is never
overwritten. Any JDBC URL works; secrets come from the caller (for example
from the environment), never from files in the repository.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zoneflow.sources.zones import count_rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_to_jdbc(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> int:
    """Append the CSV file's rows to ``table``; return the number of rows written."""
    df = read_csv(spark, path, schema)
    props = dict(properties or {})
    return count_rows(df, lambda d: d.write.mode("append").jdbc(url, table, properties=props))


def key_bounds(count: Callable[[int, int], int], low: int, high: int, parts: int) -> list[int]:
    """Where to cut the keys from ``low`` to ``high`` into up to ``parts`` ranges of similar size.

    ``count(a, b)`` tells how many rows have a key from ``a`` to ``b``. A key that many rows share is never cut.
    """
    ranges = [(count(low, high), low, high)]
    while len(ranges) < parts and (wide := [r for r in ranges if r[1] < r[2]]):
        rows, a, b = fullest = max(wide)
        if rows <= 1:
            break
        middle = (a + b) // 2
        left = count(a, middle)
        ranges.remove(fullest)
        ranges += [r for r in ((left, a, middle), (rows - left, middle + 1, b)) if r[0]]
    return sorted(a for _, a, _ in ranges)[1:]


def key_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    """One condition for each range between ``bounds``; every row meets exactly one."""
    if not bounds:
        return ["1 = 1"]
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(bounds, bounds[1:], strict=False)]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *inner, f"{key} >= {bounds[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              key: str | None = None, parts: int = 1) -> DataFrame:
    """A database table, read in up to ``parts`` ranges of ``key``, a column of whole numbers."""
    properties = dict(properties or {})
    if key is None or parts <= 1:
        return spark.read.jdbc(url, table, properties=properties)

    def ask(what: str, where: str = "1 = 1"):
        return spark.read.jdbc(url, f"(SELECT {what} FROM {table} WHERE {where}) asked", properties=properties).first()

    low, high = ask(f"MIN({key}) AS low, MAX({key}) AS high")
    if low is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = key_bounds(lambda a, b: int(ask("COUNT(*) AS n", f"{key} BETWEEN {a} AND {b}")[0]), int(low), int(high), parts)
    return spark.read.jdbc(url, table, predicates=key_predicates(key, bounds), properties=properties)
