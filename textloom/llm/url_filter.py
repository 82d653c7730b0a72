"""Allow or block URLs by listed hosts and path prefixes.

A URL could match any listed pair of a host suffix and a path prefix of its
own. All such pairs are looked up in a blocked Bloom filter, small whatever
the length of the list. What passes goes to an exact join with the list,
which removes the false positives. The longest match decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.session import table

# One 64-bit word each, so the filter never exceeds 2 MB; a longer list only lets more through to the exact join.
BLOCKS = 1 << 17
BITS_SET = 4
# (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """Between the first ``://`` and the path, query or fragment, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """From the host to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: str, path: str) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(BLOCKS)).cast("int")


def _bits(host: str, path: str) -> Column:
    """A word with up to ``BITS_SET`` bits, each chosen by six bits of another hash."""
    h = F.xxhash64(F.lit("bits"), host, path)
    word = F.lit(0).cast("long")
    for i in range(BITS_SET):
        bit = F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return word


def bloom_filter(rules: DataFrame) -> DataFrame:
    """``block``, ``word``: the filter's words that have any bit set, at most ``BLOCKS`` rows."""
    return rules.groupBy(_block("host", "path").alias("block")).agg(F.bit_or(_bits("host", "path")).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``row`` (the page's columns), ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``; hosts count with all
    their subdomains and must be in lower case. The rule with the most
    characters wins, of equal ones the longer host, then ``block``. A URL
    that isn't listed has a null ``rule`` and the verdict ``otherwise``,
    as have null and malformed URLs. Repeated pages and rules change nothing.
    """
    split = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    rules = rules.select("host", "path", "verdict").dropna().filter("host <> ''")
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.sort_array(F.collect_set(F.char_length("path")))).first()
    most_labels, lengths = shape[0] or 0, shape[1]

    labels = F.split("host", r"\.")
    n = F.size(labels)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(max(1, most_labels)))), lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."))
    fitting = F.filter(F.array(*[F.lit(x) for x in lengths]).cast("array<int>"), lambda x: x <= F.char_length("path"))
    prefixes = F.transform(fitting, lambda x: F.substring(F.col("path"), F.lit(1), x))
    urls = split.select("host", "path").filter("host <> ''").distinct()
    pairs = (
        urls.select("host", "path", F.explode(suffixes).alias("of_host"), prefixes.alias("prefixes"))
        .select("host", "path", "of_host", F.explode("prefixes").alias("of_path"))
        .select("*", _block("of_host", "of_path").alias("block"), _bits("of_host", "of_path").alias("bits"))
    )
    possible = pairs.join(F.broadcast(bloom_filter(rules)), "block").filter(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    listed = rules.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "verdict")
    strength = F.struct(F.char_length(F.concat("of_host", "of_path")), F.char_length("of_host"), F.col("verdict") == "block")
    best = (
        possible.join(listed, ["of_host", "of_path"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("of_host", "of_path").alias("rule"), "verdict"), strength).alias("best"))
    )
    return split.join(best, ["host", "path"], "left").select("row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standing host rules on every web page."""
    listed = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
