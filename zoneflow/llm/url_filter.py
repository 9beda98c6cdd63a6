"""Allowing and blocking pages by their URLs.

A few rules on sites and folders decide first. For all other pages a list of
unwanted URLs counts, which may be long. Its canonical URLs are put into a blocked
Bloom filter: one hash picks a block, a second one the bits inside it. As each
URL needs a single block, the filter is a small table that Spark joins by block number.
Pages that the filter passes are possible hits; only these are shuffled and joined
with the list itself, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.columns import keep_except
from zoneflow.llm.storage import materialise

ALLOW, BLOCK = "allow", "block"
WORDS, PROBES = 64, 5  # a block has 64 words of 64 bits, a URL sets five bits of it
BITS_PER_URL = 12
MOST_BLOCKS = 2**16  # 32 MB; a longer list lets more false hits through to the join


def host_of(url: Column) -> Column:
    """The host after the first ``://``, in lower-case ASCII letters; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query string or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for all spellings of a page's URL: host and path without a closing slash; null without a host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, F.rtrim(path_of(url), F.lit("/"))))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null.

    A rule ``site/folder/`` fits the site and its subdomains where the path starts with ``/folder/``.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/")), reverse=True):
        site, slash, folder = rule.partition("/")
        inside = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + folder)
        fits.append(F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _bits(url: Column) -> list[tuple[Column, Column]]:
    """The (word, mask) of each bit that a URL sets in its block."""
    draw = F.xxhash64(url, F.lit("bits"))
    part = lambda at: F.shiftrightunsigned(draw, at).bitwiseAND(F.lit(63)).cast("int")
    return [(part(12 * k), F.call_function("shiftleft", F.lit(1).cast("long"), part(12 * k + 6))) for k in range(PROBES)]


def bloom_filter(urls: DataFrame, column: str, blocks: int) -> DataFrame:
    """The filter of ``column`` as a table: __at (number of the block), __words (array of long)."""
    bits = F.array(*(F.struct(word.alias("word"), mask.alias("mask")) for word, mask in _bits(F.col(column))))
    words = urls.select(F.pmod(F.xxhash64(column), F.lit(blocks)).alias("__at"), F.inline(bits)).groupBy("__at", "word").agg(F.bit_or("mask").alias("mask"))
    filled = F.map_from_entries(F.collect_list(F.struct("word", "mask")))
    return words.groupBy("__at").agg(filled.alias("filled")).select(
        "__at", F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda k: F.coalesce(F.try_element_at("filled", k), F.lit(0).cast("long"))).alias("__words")
    )


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (), url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` are a few pairs of a verdict and ``site/folder/``; of those that fit,
    the longest decides, and ``rule`` names it. Any other page is blocked if
    the ``url`` column of ``listed`` holds its URL in any spelling, else allowed. A
    page without a host (null or no ``://``) is allowed. Listed URLs without a host
    count as not there; repeated ones count once. Every row of ``pages`` is in the result.
    """
    urls = materialise(listed.select(canonical(F.col("url")).alias("__listed")).where("__listed is not null").distinct(), "listed-urls")
    blocks = min(max(urls.count() * BITS_PER_URL // (WORDS * 64), 1), MOST_BLOCKS)
    kept = keep_except(pages, "host", "path", "rule", "verdict")
    parts = {"host": host_of(F.col(url)), "path": path_of(F.col(url)), "__url": canonical(F.col(url))}
    known = pages.select(*(F.col(c) for c in kept), *(value.alias(name) for name, value in parts.items()))
    known = known.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    # a null has no block, so pages that a rule decides pass the filter by
    block = F.when(F.col("__rule").isNull(), F.pmod(F.xxhash64("__url"), F.lit(blocks)))
    tested = known.withColumn("__block", block).join(
        F.broadcast(bloom_filter(urls, "__listed", blocks)), F.col("__block") == F.col("__at"), "left"
    )
    hit = F.col("__url").isNotNull() & F.col("__words").isNotNull()
    for word, mask in _bits(F.col("__url")):
        hit = hit & (F.get("__words", word).bitwiseAND(mask) != 0)
    tested = tested.withColumn("__hit", F.coalesce(hit, F.lit(False)))
    checked = tested.where("__hit").join(urls, F.col("__url") == F.col("__listed"), "left")
    verdict = lambda otherwise: (F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", otherwise).alias("verdict"))
    return tested.where("not __hit").select(*kept, "host", "path", *verdict(F.lit(ALLOW))).union(
        checked.select(*kept, "host", "path", *verdict(F.when(F.col("__listed").isNull(), ALLOW).otherwise(BLOCK)))
    )
