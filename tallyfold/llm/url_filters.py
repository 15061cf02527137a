"""Judge page addresses by host and path rules and by a list of blocked addresses."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


# Rules of the stored crawl: which parts of the example hosts may be used.
CRAWL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, query, fragment, index page or
    slash at the end; null without a host."""
    bare = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), bare))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: str) -> Column:
    """The bits that an address sets in the 64-bit word of its block."""
    mixed = F.xxhash64(F.lit("bits"), F.col(url))
    word = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        position = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return word


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of column ``url``: one 64-bit word for each block that holds an address."""
    return (listed.groupBy(_block("url", blocks).alias("block"))
            .agg(F.bit_or(_bits("url")).alias("word")))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = CRAWL_RULES) -> DataFrame:
    """Verdict for the ``url`` of every row of ``pages``.

    Returns ``page_id, host, path, rule, verdict, listed``.  The longest fitting rule decides; without one,
    a page is blocked if its canonical address is among ``listed`` (one column ``url`` of canonical
    addresses) and allowed otherwise.  A null url or one without ``://`` has an empty host and path,
    fits no rule and is allowed.  Repeated rows of either table, null addresses and an empty list are
    fine; other columns are ignored.

    The filter holds 8 bytes for about four listed addresses, so most pages are cleared by a join
    with a small table.  Only possible hits are joined with the list itself, which removes the false ones.
    """
    listed = listed.select("url").filter("url IS NOT NULL").distinct()
    blocks = max(1, listed.count() // KEYS_PER_BLOCK)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("url", canonical_url(F.col("host"), F.col("path")))
    # Pages without an address need no join, where they would all meet in one block.
    probed = (keyed.filter("url IS NOT NULL").withColumn("block", _block("url", blocks))
              .join(stored(bloom_filter(listed, blocks)), "block", "left")
              .withColumn("possible", F.coalesce(F.col("word").bitwiseAND(_bits("url")) == _bits("url"), F.lit(False))))
    columns = ["page_id", "host", "path"]
    cleared = (probed.filter("NOT possible").select(*columns).unionByName(keyed.filter("url IS NULL").select(*columns))
               .withColumn("listed", F.lit(False)))
    hits = (probed.filter("possible").select(*columns, "url")
            .join(listed.withColumn("listed", F.lit(True)), "url", "left")
            .select(*columns, F.coalesce("listed", F.lit(False)).alias("listed")))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return (cleared.unionByName(hits).withColumn("found", found)
            .select(*columns, F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", by_list).alias("verdict"), "listed"))
