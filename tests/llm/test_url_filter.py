import re

from pyspark.sql import functions as F

from zoneflow.llm import url_filter

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]
SCHEMA = "page_id long, url string, host string, words string"


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (found[1].lower(), found[2]) if found else ("", "")


def plain(url, listed):
    host, path = parts(url)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
    if fits:
        return (host, path, *max(fits)[1:])
    known = {h + p.rstrip("/") for h, p in map(parts, listed) if h}
    return host, path, None, "block" if host and host + path.rstrip("/") in known else "allow"


def judged(spark, urls, listed):
    pages = spark.createDataFrame([(k, u, "own", "own") for k, u in enumerate(urls)], SCHEMA)
    return url_filter.judge(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES)


def test_verdicts_equal_a_plain_lookup(spark):
    urls = [
        None, "", "no scheme.com/en/", "://", "http://", "http://com", "http://com/", "https://SHOP.com/en/1?x=http://a.net/es/", "http://shop.com/enter",
        "http://www.shop.com/en/", "http://www.shop.com/en", "http://notshop.com/en/1", "http://a.net/es/1", "http://a.net/es", "http://xnet/es/",
        "http://bad.org/a/", "https://BAD.org/a#top", "http://bad.org/A", "http://bad.org", "http://b.net/de/1//", "http://é.org/ü", "http://" + "a" * 70000 + ".org/" + "/" * 70000,
    ] + [f"http://site{k % 90}.org/page/{k}" for k in range(900)] + ["http://hot.org/page"] * 400  # made-up pages
    listed = ["http://bad.org/a", "ftp://bad.org/a/?q", None, "bad.org/A", "http://b.net/de/1", "http://é.org/ü", urls[21], "http://hot.org/page/"]
    listed += [f"https://site{k % 90}.org/page/{k}/" for k in range(0, 900, 7)]
    found = judged(spark, urls, listed)
    assert found.columns == ["page_id", "url", "words", "host", "path", "rule", "verdict"]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got == {k: plain(u, listed) for k, u in enumerate(urls)}


def test_empty_tables(spark):
    assert judged(spark, ["http://a.org/"], []).first()["verdict"] == "allow"
    assert judged(spark, [], ["http://a.org/"]).collect() == []


def test_filter_passes_all_listed_urls_and_few_others(spark):
    urls = spark.range(40000).select(F.concat(F.lit("site.org/"), "id").alias("url"))
    blocks = 40000 * url_filter.BITS_PER_URL // 4096
    bits = url_filter.bloom_filter(urls.where("url like '%0'"), "url", blocks // 10)
    tested = urls.join(bits, F.pmod(F.xxhash64("url"), F.lit(blocks // 10)) == F.col("__at"))
    hit = F.lit(True)
    for word, mask in url_filter._bits(F.col("url")):
        hit = hit & (F.get("__words", word).bitwiseAND(mask) != 0)
    counts = {r["listed"]: r["hits"] for r in tested.groupBy(F.col("url").like("%0").alias("listed")).agg(F.count_if(hit).alias("hits")).collect()}
    assert counts[True] == 4000 and counts[False] < 36000 * 0.01
