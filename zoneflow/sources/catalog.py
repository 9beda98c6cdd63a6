"""Reading a folder of landed tables and their load metadata.

A source folder holds one Parquet dataset per table (``<root>/<name>.parquet``):
the landed tables, whose source columns are all text plus ``load_id`` and
``landed_at``, and the metadata tables ``data_dictionary``, ``type_map`` and
``rule_catalog``, plus ``task_audit_events``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.dictionary import TableSpec, resolve_dictionary, spec_from_rows
from zoneflow.operators.rules import Rule, rules_from_rows
from zoneflow.plans.history import TableHistory

DATA_DICTIONARY = "data_dictionary"
TYPE_MAP = "type_map"
RULE_CATALOG = "rule_catalog"
TASK_EVENTS = "task_audit_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SourceCatalog:
    """Tables of one source folder, with their dictionary specs and suites."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._specs: dict[str, TableSpec] = {}
        self._suites: dict[str, list[Rule]] = {}
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A table of the folder."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._tables[name]

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table(DATA_DICTIONARY)

    @cached_property
    def type_map(self) -> DataFrame:
        return self.table(TYPE_MAP)

    @cached_property
    def rule_catalog(self) -> DataFrame:
        return self.table(RULE_CATALOG)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_dictionary(self.dictionary, self.type_map)

    @cached_property
    def _resolved_rows(self) -> list[dict]:
        # the whole dictionary is configuration: one row per source column
        return [r.asDict() for r in self.resolved.collect()]

    @cached_property
    def _rule_rows(self) -> list[dict]:
        # the whole rule catalogue is configuration: one row per rule
        return [r.asDict() for r in self.rule_catalog.collect()]

    def tables(self) -> list[str]:
        return sorted({r["table_name"] for r in self._resolved_rows})

    def spec(self, name: str, partition_by: Sequence[str] = ()) -> TableSpec:
        if name not in self._specs:
            self._specs[name] = spec_from_rows(self._resolved_rows, name)
        return self._specs[name].with_partitioning(partition_by)

    def suite(self, name: str) -> list[Rule]:
        if name not in self._suites:
            self._suites[name] = rules_from_rows(r for r in self._rule_rows if r["suite_name"] == name)
        return self._suites[name]

    def history(self, name: str) -> TableHistory:
        return TableHistory(self.table(name), self.spec(name), self.suite(name))
