"""Reading a source system for ingestion.

A connection is ``{connname, conntype, conninfo: {sourceName, url, user, ...}}``.
:func:`read_source` picks a Spark data source by ``conntype`` and reads one
table or collection; the landing task then keeps the dictionary's columns as
delivered. Connector libraries (for example a document-store or a JDBC
driver) must be on the cluster's classpath; credentials are taken from the
environment variable named in ``conninfo["password_env"]`` when given, never
stored with the connection. A system that delivers exports instead of answering
queries names their format in ``conninfo["export"]``; ``url`` is then their folder.
"""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zoneflow.sources.jdbc import read_jdbc

# Spark data source used for each connection type.
FORMATS = {
    "mongodb": "mongodb",
    "mssql": "jdbc",
    "sqlserver": "jdbc",
    "mysql": "jdbc",
    "jdbc": "jdbc",
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
}


def find_connection(connections: list[dict[str, Any]], name: str, kind: str | None = None) -> dict[str, Any]:
    """The connection called ``name``; where several are, the one of type ``kind``."""
    named = [c for c in connections if c.get("connname") == name]
    if len(named) > 1:
        named = [c for c in named if c["conntype"] == kind]
    if len(named) != 1:
        raise KeyError(f"no single connection named {name!r} of type {kind!r}")
    return named[0]


def reader_options(connection: dict[str, Any], table: str) -> tuple[str, dict[str, str], str | None]:
    """(format, options, path) for reading ``table`` through ``connection``."""
    kind = connection["conntype"].lower()
    if kind not in FORMATS:
        raise ValueError(f"unsupported connection type {kind!r}")
    info = dict(connection.get("conninfo") or {})
    fmt = FORMATS[kind]
    if info.get("export"):
        return info["export"], {}, f"{info['url'].rstrip('/')}/{table}"
    opts: dict[str, str] = {}
    password = os.environ.get(info["password_env"]) if info.get("password_env") else None
    if fmt == "mongodb":
        opts = {"connection.uri": info["url"], "database": info.get("sourceName", ""), "collection": table}
        return fmt, opts, None
    if fmt == "jdbc":
        opts = {"url": info["url"], "dbtable": table}
        if info.get("user"):
            opts["user"] = info["user"]
        if password is not None:
            opts["password"] = password
        return fmt, opts, None
    return fmt, {"header": "true"} if fmt == "csv" else {}, f"{info['url'].rstrip('/')}/{table}"


def read_source(spark: SparkSession, connection: dict[str, Any], table: str, key: str | None = None) -> DataFrame:
    """Read one source table through its connection.

    A database table is read in as many parts as ``conninfo["parts"]`` says, by ranges
    of ``key``, its key of whole numbers.
    """
    fmt, opts, path = reader_options(connection, table)
    if fmt == "jdbc":
        login = {name: opts[name] for name in ("user", "password") if name in opts}
        return read_jdbc(spark, opts["url"], table, login, key, int(connection["conninfo"].get("parts", 1)))
    reader = spark.read.format(fmt).options(**opts)
    return reader.load(path) if path else reader.load()
