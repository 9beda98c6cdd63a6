"""SQL text for DuckDB reference queries: typing landed text as the bronze
zone does (null text becomes "" first; numbers must match the decimal syntax
after trimming ASCII white space; integers are truncated toward zero and null
outside their range; timestamps only as ``yyyy-MM-dd HH:mm:ss[.ffffff]``)."""

from __future__ import annotations

SPACE = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def number_text(col: str) -> str:
    t = f"trim(coalesce({col}, ''), {SPACE})"
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN {t} END"


def int_cast(col: str, sql_type: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({number_text(col)} AS DECIMAL(38,18))) AS {sql_type})"


def double_cast(col: str) -> str:
    return f"TRY_CAST({number_text(col)} AS DOUBLE)"


def timestamp_cast(col: str) -> str:
    t = f"coalesce({col}, '')"
    return f"CASE WHEN regexp_full_match({t}, '{TIMESTAMP}') THEN TRY_CAST({t} AS TIMESTAMP) END"
