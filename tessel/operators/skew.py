"""Joins that stay balanced when a few keys yield a large share of the pairs.

A key's work is the number of pairs it yields, rows on one side times rows on
the other. Keys that yield more than a task's fair share get several salts:
their rows on the larger side are dealt out over the salts, and those on the
other side are repeated for each. All other keys have one salt, so every join
has the same plan whatever its size. At most ``TASKS_PER_CORE`` keys per core
can pass the fair share, which bounds the table of salts that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASKS_PER_CORE = 4


def key_salts(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``key``, ``_left`` and ``_right``: into how many parts each side of a key
    with more than a fair share of the pairs is dealt."""
    shares = TASKS_PER_CORE * big.sparkSession.sparkContext.defaultParallelism
    left = big.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    right = small.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    pairs = F.col("_l").cast("double") * F.coalesce("_r", F.lit(1))
    counts = left.join(right, key, how).withColumn("_pairs", pairs)
    share = counts.agg(F.sum("_pairs") / shares).scalar()
    parts = F.ceil(F.col("_pairs") / F.col("_share"))
    # An unmatched row of a left join must appear once, so its side is never repeated.
    on_left = F.lit(how == "left") | (F.col("_l") >= F.coalesce("_r", F.lit(1)))
    return (counts.withColumn("_share", share).where(F.col("_pairs") > F.col("_share"))
            .select(key, F.when(on_left, parts).otherwise(1).alias("_left"), F.when(on_left, 1).otherwise(parts).alias("_right")))


def balanced_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` ``inner`` or ``left``, with the
    pairs of hot keys spread over several tasks."""
    if how not in ("inner", "left"):
        raise ValueError("balanced_join supports inner and left joins")
    salts = F.broadcast(key_salts(big, small, key, how))

    def dealt(rows: DataFrame, own: str, other: str, mine: str, theirs: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1)))
        copies = F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)
        return (rows.join(salts, key, "left").select(*rows.columns, part.alias(mine), F.explode(copies).alias(theirs)))

    left = dealt(big, "_left", "_right", "_a", "_b")
    right = dealt(small, "_right", "_left", "_b", "_a")
    return left.join(right, [key, "_a", "_b"], how).drop("_a", "_b")
