r"""Scanning texts for credentials through an inverted index of trigrams.

Each rule is a regular expression. Trying all of them on every text is slow, so
a rule's expression is first turned into a Boolean query on trigrams: text that
matches ``secret\s*=`` holds ``sec``, ``ecr``, ``cre`` and ``ret``. The index has
a posting (trigram, text) for each trigram that some query asks for; grouping the
postings by text intersects them, and only the texts that satisfy a rule's query
are searched with its expression. Rules without mandatory trigrams (runs of
hexadecimal digits) search every text.

Postings carry a hash of the text, so equal texts share them; if two texts
collide, one is searched in vain. Everything is built from SQL functions.

``spans`` of a text are its findings: kind, start and end (exclusive), in
characters, by start and then in the order of the rules. A null text counts as
empty and has none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.columns import keep_except
from zoneflow.llm.storage import materialise
from zoneflow.llm.trigrams import trigram_query

REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has ``least`` characters or more.

    ``redact`` and ``put`` say what to replace when texts are cleaned.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    redact: str = ""
    put: str = REDACTED


_NAME = r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)"
#: What stands between the lines of a key: line breaks, also escaped ones, quotes and the like.
_GAP = r"(?:\\++[nrt]|[\s\"'>+,])++"
#: A private key from its first line to its last, or as far as its lines of base64 go if the last is missing.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*+[A-Za-z0-9,-]++)*+(?:{_GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++(?:{_GAP}[A-Za-z0-9+/]++={{0,2}}+)?+)?+"
)
#: Private keys, values assigned to telling names, cloud access keys, long
#: hexadecimal strings, and tokens with well-known prefixes. Private keys come
#: first, as a mark inside one would hide where it ends.
RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
        redact=_NAME + r"[A-Za-z0-9+/_.=-]{12,}",
        put="$1" + REDACTED,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("forge_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
)


def _running_total(sizes: Column, block: int = 256) -> Column:
    """For each value of an array, the sum of those before it.

    An array grows by copying, so the sums are made in blocks: the work stays
    near linear for texts with very many matches.
    """

    def before(values: Column) -> Column:  # one longer than ``values``
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(values, start, lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    starts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int"))
    blocks = F.transform(starts, lambda k: F.slice(sizes, k * block + 1, F.lit(block)))
    offsets = before(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda acc, x: acc + x)))
    pairs = F.arrays_zip(blocks.alias("block"), F.slice(offsets, F.lit(1), F.size(blocks)).alias("offset"))
    sums = F.transform(pairs, lambda p: F.transform(before(p["block"]), lambda x: x + p["offset"]))
    # each block's list ends with its total, which the next block begins with
    trimmed = F.transform(sums, lambda s: F.slice(s, F.lit(1), F.size(s) - 1))
    return F.flatten(trimmed)


def _found(text: Column, order: int, rule: Rule) -> Column:
    """Array of (start, order, kind, end) of a rule's matches in ``text``.

    Functions return matches, not their places; these follow from the lengths
    of the matches and of what lies between them.
    """
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start:long,order:int,kind:string,end:long>>")
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m).cast("long"))
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m))
    between = F.transform(F.split(text, rule.pattern, -1), lambda p: F.length(p).cast("long"))
    gaps = F.slice(between, F.lit(1), F.size(matches))
    before = _running_total(F.zip_with(gaps, matches, lambda g, m: g + m))
    rows = F.arrays_zip(before.alias("before"), gaps.alias("gap"), matches.alias("long"), values.alias("value"))
    spans = F.transform(
        F.filter(rows, lambda r: r["value"] >= rule.least),
        lambda r: F.struct(
            (r["before"] + r["gap"]).alias("start"),
            F.lit(order).alias("order"),
            F.lit(rule.kind).alias("kind"),
            (r["before"] + r["gap"] + r["long"]).alias("end"),
        ),
    )
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def postings(df: DataFrame, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The index: a row (trigram, text_hash) for each of ``trigrams`` that a text holds in either case."""
    lower = df.select(F.lower(F.col(text)).alias("body"), F.xxhash64(F.col(text)).alias("text_hash"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("body"), t))
    return lower.select("text_hash", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The texts (text_hash) that satisfy some rule's query, with the numbers of these rules (``may_match``)."""
    held = index.groupBy("text_hash").agg(F.collect_set("trigram").alias("held"))

    def satisfied(rule: Rule) -> Column:
        every = lambda trigrams: reduce(Column.__and__, (F.array_contains("held", t) for t in sorted(trigrams)))
        clauses = [reduce(Column.__or__, map(every, sorted(c, key=sorted))) for c in trigram_query(rule.pattern)]
        return reduce(Column.__and__, clauses)

    numbers = [F.when(satisfied(r), F.lit(k)) for k, r in enumerate(rules) if trigram_query(r.pattern)]
    found = held.select("text_hash", F.array_compact(F.array(*numbers)).alias("may_match"))
    return found.where(F.size("may_match") > 0)


def scan(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, spans: str = "spans") -> DataFrame:
    """``df`` with the findings of ``rules`` in the column ``spans``."""
    asked = sorted({t for r in rules for clause in trigram_query(r.pattern) for way in clause for t in way})
    kept = F.struct(*(F.col(f"`{c}`") for c in keep_except(df, spans))).alias("row")
    rows = df.select(kept, F.coalesce(F.col(text), F.lit("")).alias("body"))
    if asked:
        found = materialise(candidates(postings(df, text, asked), rules), "secret-candidates")
        rows = rows.join(found, F.xxhash64("body") == F.col("text_hash"), "left")
    else:
        rows = rows.withColumn("may_match", F.lit(None).cast("array<int>"))

    def searched(order: int, rule: Rule) -> Column:
        every = _found(F.col("body"), order, rule)
        if not trigram_query(rule.pattern):
            return every
        return F.when(F.array_contains("may_match", order), every).otherwise(F.array().cast("array<struct<start:long,order:int,kind:string,end:long>>"))

    ordered = F.array_sort(F.concat(*(searched(k, r) for k, r in enumerate(rules))))
    named = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("row.*", named.alias(spans))


def redact(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """``text`` with every secret that the rules find replaced by a mark."""
    for rule in rules:
        text = F.regexp_replace(text, rule.redact or rule.pattern, rule.put)
    return text
