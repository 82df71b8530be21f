"""Exact URL lists held in a cascade of Bloom filters.

The first filter holds the listed keys.  The keys of the corpus that it passes by
mistake go into a second one, the listed keys that this one passes into a third,
and so on until no mistake is left.  Each filter places keys in its own way, so two
keys that one filter confuses are told apart by a later one.  For every key of the corpus the cascade then
answers as exactly as a join would, in a few bits for each listed key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from vitrine.llm.bloom import build, contains
from vitrine.llm.storage import stored

BITS_PER_KEY = 12
PROBES = 6
#: A filter of more bits than this is split by key, and lookups take its parts in turn.
MOST_BITS = 1 << 28
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Parts of host names that put a host on the block list.
SUSPECT_NAMES = ("ads-", "casino-", "spam-")


def members(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Whether keys are listed: the first filter that lacks a key decides."""
    listed, open_ = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
    for k, level in enumerate(levels):
        passed = open_ & contains(level, hashes, PROBES, k)
        listed[open_ & ~passed] = k % 2 == 1
        open_ = passed
    listed[open_] = len(levels) % 2 == 1
    return listed


def _passes(words, level: int):
    @F.arrow_udf(BooleanType())
    def passes(key: pa.Array) -> pa.Array:
        return pa.array(contains(words.value, key.to_numpy(zero_copy_only=False), PROBES, level))

    return passes


def _look_up(levels):
    @F.arrow_udf(ArrayType(BooleanType()))
    def look_up(hashes: pa.Array) -> pa.Array:
        sizes = hashes.value_lengths().to_numpy(zero_copy_only=False)
        found = members(levels.value, hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(found))

    return look_up


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Filters for ``keys`` (key: 64-bit hash, listed: boolean), one row per key of the corpus."""
    levels: list[np.ndarray] = []
    wanted, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
    while n := wanted.count():
        bits = 64 * -(-max(n * BITS_PER_KEY, 1024) // 64)
        level = len(levels)
        levels.append(build(wanted, bits, PROBES, level))
        passes = _passes(keys.sparkSession.sparkContext.broadcast(levels[-1]), level)
        wanted, others = stored(others.where(passes("key")), "cascade"), wanted
    return levels


def mark_listed(frame: DataFrame, keys: str, listed: DataFrame, name: str) -> DataFrame:
    """``frame`` with a column ``name``: for each entry of the string array ``keys``, whether ``listed`` has it.

    ``listed`` is a one-column table of strings.  Only the cascades are built from
    joined keys; the rows of ``frame`` are looked up where they are.
    """
    wanted = listed.select(F.xxhash64(F.col(listed.columns[0])).alias("key"), F.lit(True).alias("listed"))
    every = frame.select(F.explode(keys).alias("key")).select(F.xxhash64("key").alias("key"), F.lit(False).alias("listed"))
    universe = stored(wanted.unionByName(every).groupBy("key").agg(F.max("listed").alias("listed")), "keys")
    parts = -(-universe.where("listed").count() * BITS_PER_KEY // MOST_BITS) or 1
    frame = frame.withColumn(name, F.transform(keys, lambda _: F.lit(False)))
    for part in range(parts):
        levels = build_cascade(universe.where(F.pmod("key", F.lit(parts)) == part))
        found = _look_up(frame.sparkSession.sparkContext.broadcast(levels))(F.transform(keys, lambda key: F.xxhash64(key)))
        own = F.transform(keys, lambda key: F.pmod(F.xxhash64(key), F.lit(parts)) == part)
        frame = frame.withColumn(name, F.zip_with(name, F.zip_with(found, own, lambda a, b: a & b), lambda a, b: a | b))
        if parts > 1:  # hold one part of a long list in memory at a time
            frame = stored(frame, "lookups")
    return frame


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_keys(host: Column, path: Column, depth: int) -> Column:
    """The rules that could fit a URL, longest first: each parent domain with each leading part of the path."""
    domains = F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))), lambda k: F.call_function("substring_index", host, F.lit("."), -k))
    slashes = F.least(F.regexp_count(path, F.lit("/")), F.lit(depth))
    starts = F.when(slashes > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))),
        lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    every = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.struct((-F.length(d) - F.length(s)).alias("order"), F.concat(d, s).alias("key")))))
    return F.transform(F.sort_array(every), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules=RULES, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` are pairs of a verdict and a domain with the start of a path, which
    ends in a slash.  A rule fits its domain and all below; the longest decides.
    Without one, hosts in ``blocked_hosts`` are blocked (by default those whose
    name has a part that starts like SUSPECT_NAMES), and all others allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if blocked_hosts is None:
        blocked_hosts = parts.where(F.col("host").rlike(rf"(^|\.)({'|'.join(SUSPECT_NAMES)})")).select("host").distinct()
    listed = lambda keys: pages.sparkSession.createDataFrame([(k,) for k in keys], "key string")
    depth = max((rule.count("/") for _, rule in rules), default=0)
    found = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), depth)).withColumn("hosts", F.array("host"))
    found = mark_listed(found, "keys", listed(rule for _, rule in rules), "fits")
    found = mark_listed(found, "keys", listed(rule for verdict, rule in rules if verdict == "allow"), "allows")
    found = mark_listed(found, "hosts", blocked_hosts, "blocked")
    at = F.array_position("fits", True).cast("int")
    allowed = F.when(at > 0, F.get("allows", at - 1)).otherwise(~F.get("blocked", F.lit(0)))
    return found.select("page_id", "host", "path", F.when(at > 0, F.get("keys", at - 1)).alias("rule"),
                        F.when(allowed, "allow").otherwise("block").alias("verdict"))
