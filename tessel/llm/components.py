"""Comparing the rows of groups, and connected components of the links found.

Components: every round moves all links one step towards stars around the smallest node
of each component (the alternating large-star and small-star steps), so the
number of rounds grows with the logarithm of the longest path. Links never
leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.common import stored


def into_cells(rows: DataFrame, item: str, cell_rows: int) -> DataFrame:
    """``rows`` without column ``key`` and with ``cell``, so that any two rows of
    a key meet in some cell.

    A group of more than ``cell_rows`` rows is cut into parts by a hash of
    ``item``, and each pair of parts gets a cell, so no task needs a whole hot
    group. Rows that are alone with their key are dropped.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / cell_rows).alias("parts")
    dealt = rows.join(sizes.where("n > 1").select("key", parts), "key").withColumn("part", F.pmod(F.xxhash64(item), "parts"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: o != F.col("part")))
    met = dealt.select("*", F.explode(others).alias("other"))
    return (met.withColumn("cell", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
            .drop("key", "parts", "part", "other"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the smallest node around it."""
    both = links.select("node", "to").unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    low = both.groupBy("node").agg(F.min("to").alias("low"))
    return (both.join(low, "node").where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("low", "node").alias("to")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node, and its neighbours below it, to the smallest of them."""
    low = links.groupBy("node").agg(F.min("to").alias("low"))
    return (links.join(low, "node").where(F.col("to") != F.col("low"))
            .select(F.col("to").alias("node"), F.col("low").alias("to"))
            .unionByName(low.select("node", F.col("low").alias("to"))).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is tied to, for every
    node with a link except the smallest ones themselves.

    Self-links and repeated or reversed links make no difference; an empty
    table gives no rows. Links with a null end are ignored.
    """
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == seen or not now[0]:
            return links.select("node", F.col("to").alias("component"))
        seen = now
        links = stored(_small_star(_large_star(links)), "links")
