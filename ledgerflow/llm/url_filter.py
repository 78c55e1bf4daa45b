"""Allow and block web pages by their url.

Written rules decide first. For the urls they leave open, a blocklist of hosts
decides through a cascade of Bloom filters. The first filter holds the listed
hosts; the second holds those other hosts of the corpus that the first lets
through by mistake; the third holds the listed hosts that the second catches
wrongly, and so on until no mistake is left. As every host of the corpus takes
part, the cascade answers exactly for all of them, and pages are judged in one
scan without a join.

A null url, or one without ``://``, has an empty host and path. Repeated pages
each get their own row. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Site names whose hosts, under any domain and with any subdomain, are blocked.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row table with its 64-bit words, and their number."""

    words: DataFrame
    size: int
    number: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _positions(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * hashes + i), key), F.lit(size * 64)) for i in range(hashes)]


def _passes(key: Column, level: Level, hashes: int) -> Column:
    words = level.words.scalar()
    hit = F.lit(True)
    for p in _positions(key, level.number, level.size, hashes):
        hit = hit & (F.getbit(F.get(words, F.floor(p / 64).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1)
    return hit


def _filter_words(keys: DataFrame, number: int, size: int, hashes: int) -> DataFrame:
    """One row: the filter's words in order. Keys are merged into words before they are gathered."""
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), number, size, hashes))).alias("p")).select(
        F.floor(F.col("p") / 64).alias("word"), F.expr("shiftleft(1L, cast(p % 64 as int))").alias("bits"))
    empty = keys.sparkSession.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def build_cascade(keys: DataFrame, bits_per_key: int = 16, hashes: int = 4,
                  max_filter_bytes: int = 64 << 20) -> list[Level] | None:
    """The filters that separate listed from other keys.

    ``keys`` has each key of the corpus once, as ``key`` and ``listed``. Every
    filter is sized by the keys that it holds. Returns None if the first would
    take more than ``max_filter_bytes`` on every executor.
    """
    held, others = keys.filter("listed"), keys.filter("NOT listed")
    levels: list[Level] = []
    while count := held.count():
        size = -(-count * bits_per_key // 64)
        if size * 8 > max_filter_bytes:
            return None
        words = _filter_words(held, len(levels), size, hashes)
        level = Level(materialize(words, "url-filter"), size, len(levels))
        levels.append(level)
        held, others = others.filter(_passes(F.col("key"), level, hashes)), held
    return levels


def in_cascade(key: Column, levels: list[Level], hashes: int = 4) -> Column:
    """Whether a key of the corpus is listed: the first filter that stops it decides."""
    listed = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        listed = F.when(_passes(key, level, hashes), listed).otherwise(F.lit(level.number % 2 == 1))
    return listed


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls; rules of one length go by their text."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.text).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
               blocked_sites: tuple[str, ...] = BLOCKED_SITES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` of every page."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, blocked_sites)))
    keys = materialize(parts.select(F.col("host").alias("key")).distinct().withColumn("listed", listed), "url-hosts")
    levels = build_cascade(keys)
    if levels is None:  # a list too long to hold in memory everywhere
        parts = parts.join(keys.withColumnRenamed("key", "host"), "host")
    else:
        parts = parts.withColumn("listed", in_cascade(F.col("host"), levels))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    return parts.select("page_id", "host", "path", rule.alias("rule"),
                        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every stored page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
