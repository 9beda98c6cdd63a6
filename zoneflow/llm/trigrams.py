"""Which trigrams a text must hold for a regular expression to match.

``trigram_query`` walks the parsed expression and returns an *and* of *ors* of
trigram sets: a text can only match if, in each clause, it holds all trigrams
of at least one set. An expression without mandatory trigrams gives ``[]``.
Trigrams are lower case, so the query holds for either case.
"""

from __future__ import annotations

import re
from itertools import product

Clause = frozenset[frozenset[str]]
MOST_STRINGS = 64


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _clause(strings: set[str]) -> list[Clause]:
    """What holds when one of ``strings`` stands in the text."""
    ways = set(map(_trigrams, strings))
    least = frozenset(w for w in ways if not any(other < w for other in ways))
    return [least] if all(least) and least else []


def _walk(nodes) -> tuple[set[str] | None, list[Clause]]:
    """The strings that ``nodes`` can match where they are few, else None; and what they demand."""
    run, clauses, whole = {""}, [], True  # run: the strings that end here since the last open part

    def close() -> None:
        nonlocal run, whole
        clauses.extend(_clause(run))
        run, whole = {""}, False

    for op, value in nodes:
        kind, few, demands = str(op), None, []
        if kind == "LITERAL":
            few = {chr(value).lower()}
        elif kind == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            few = {chr(c).lower() for _, c in value}
        elif kind == "SUBPATTERN":
            few, demands = _walk(value[-1])
        elif kind == "BRANCH":
            found = [_walk(branch) for branch in value[1]]
            few = set().union(*(f for f, _ in found)) if all(f is not None for f, _ in found) else None
        elif kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            inner, inner_demands = _walk(body)
            if inner is not None and int(most) <= 2:
                few = {"".join(p) for n in range(least, int(most) + 1) for p in product(inner, repeat=n)}
            elif least:
                demands = inner_demands or _clause(inner or set())
        elif kind == "AT":
            few = {""}
        if few is not None and len(few) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in few}
            continue
        close()
        if few is not None and len(few) <= MOST_STRINGS:
            run = few
        clauses.extend(demands)
    if whole:
        return run, []
    close()
    return None, clauses


def trigram_query(pattern: str) -> list[Clause]:
    """The trigram query of ``pattern``; see the module's text."""
    strings, clauses = _walk(re._parser.parse(pattern))
    return _clause(strings) if strings is not None else clauses
