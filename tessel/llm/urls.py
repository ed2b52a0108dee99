"""URL filters with a cascade of Bloom filters.

Level 1 holds the listed keys. Level 2 holds the other keys of the corpus that
level 1 wrongly matches, level 3 the listed keys that level 2 wrongly matches,
and so on until nothing is left to correct. As the levels were built over every
key in the corpus, the answer for each of them is exact, and a page is judged
by looking at a few bits instead of joining a list.

Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import column, stored
from tessel.session import scratch_path
from tessel.sources.tables import load_table

#: Bits for each key of a level, and bits set by a key.
BITS_PER_KEY, HASHES = 10, 7
#: Keys in one cascade, 1.3 MB for its first level. Larger lists take several.
CASCADE_KEYS = 1 << 20

#: Host and path prefixes with their verdicts.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Level:
    """One Bloom filter as a constant of 64-bit words."""

    def __init__(self, keys: DataFrame, number: int, n: int):
        self.number, self.words = number, n * BITS_PER_KEY // 64 + 1
        bits = F.explode(F.array(*self._positions(F.col("key")))).alias("at")
        found = (keys.select(bits).groupBy(F.shiftright("at", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("set")).collect())
        table = [0] * self.words
        for r in found:
            table[r["word"]] = r["set"]
        self.table = ",".join(map(str, table))

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(k), key), F.lit(self.words * 64)) for k in range(HASHES)]

    def matches(self, key: Column) -> Column:
        table = F.split(F.lit(self.table), ",").cast("array<bigint>")  # folded to a constant
        return reduce(Column.__and__, [
            F.bit_get(F.get(table, F.shiftright(at, 6)), at.bitwiseAND(63).cast("int")) == 1
            for at in self._positions(key)])


def build_cascade(keys: DataFrame) -> list[Level]:
    """The levels that tell listed keys from the others exactly.

    ``keys`` holds each ``key`` of the corpus once, with ``listed`` true or false.
    """
    levels: list[Level] = []
    left = {True: keys.where("listed"), False: keys.where("not listed")}
    while True:
        side = len(levels) % 2 == 0
        n = left[side].count()
        if not n and levels:
            return levels
        levels.append(Level(left[side], len(levels), n))
        left[not side] = left[not side].where(levels[-1].matches(F.col("key")))


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether ``key``, one that the cascade was built over, is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for k in reversed(range(len(levels))):
        answer = levels[k].matches(key) & answer if k % 2 == 0 else ~levels[k].matches(key) | answer
    return answer


def _slices(df: DataFrame, key: str, n: int) -> list[DataFrame]:
    """``df`` in ``n`` parts by a hash of ``key``; it is read once and written in
    a folder for each part."""
    path = scratch_path(df.sparkSession, "slices")
    part = F.pmod(F.xxhash64(F.coalesce(column(key), F.lit(""))), F.lit(n)).alias("part")
    packed = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), part)
    packed.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    back = df.sparkSession.read.schema(packed.schema).parquet(path)
    return [back.where(F.col("part") == k).select("row.*") for k in range(n)]


def mark_listed(rows: DataFrame, key: str, keys: DataFrame, name: str, cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """``rows`` with column ``name``: whether ``key`` is listed in ``keys``.

    ``keys`` must hold every key of ``rows``. A long list is cut by hash into
    cascades of bounded size, and the rows with it, so that each row meets one
    cascade only. Null keys are not listed.
    """
    n = keys.where("listed").count() // cascade_keys + 1
    parts = zip(_slices(rows, key, n), _slices(keys, "key", n)) if n > 1 else [(rows, keys)]
    return reduce(DataFrame.unionByName, [
        mine.withColumn(name, F.coalesce(is_listed(column(key), build_cascade(theirs)), F.lit(False))) for mine, theirs in parts])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits a URL and its verdict; null without one. A rule
    fits its host and all subdomains, where the path starts with the rule's."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: len(r[0])):
        at, slash, start = name.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``row`` (the input row), ``host``, ``path``, ``rule`` and ``verdict``.

    Where no rule fits, pages of a host are blocked if a rule blocks another
    page of that host in the corpus. A null URL, like one without ``://``, has an
    empty host and path; repeated rows are judged alike and all stay; an empty
    table gives no rows.
    """
    host, path = host_and_path(column(url))
    split = pages.select(F.struct(*[column(c) for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    ruled = split.withColumn("rule", rule).withColumn("says", says)
    hosts = stored(ruled.groupBy(F.col("host").alias("key")).agg(
        F.max(F.coalesce(F.col("says") == "block", F.lit(False))).alias("listed")), "hosts")
    return mark_listed(ruled, "host", hosts, "listed").select(
        "row", "host", "path", "rule", F.coalesce("says", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return filter_urls(load_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict")
