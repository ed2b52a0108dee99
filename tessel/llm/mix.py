"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source has a target, in words. Its documents are put into a fixed random
order and cut into blocks of similar size; the mix takes whole passes over the
source, then the blocks of one more pass until the target is met. The tree
deals the blocks out to output shards: a node splits its exact number of
blocks of each source between its two halves by one multivariate-
hypergeometric draw, so every shard gets the blend of a random sample while no
block is lost or used twice. Each task works out the branches that its own
blocks take, and a shard is shuffled by itself, in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.common import column, stored, word_array
from tessel.sources.tables import load_table

#: Weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in an output shard, about 100 MB of text, and in a block at most.
SHARD_WORDS = 1 << 24
BLOCK_WORDS = 1 << 20
#: Blocks of a source for every shard, so that each shard gets about its share of each source.
SHARD_BLOCKS = 32


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources take turns at ``weights`` in code-point order, null last, and share
    ``share`` times all words by weight. No target passes ``most`` times its
    source's size; what is left over is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target: dict[str | None, float] = {}
    while len(target) < len(order):
        unit = (share * sum(sizes.values()) - sum(target.values())) / sum(w for s, w in weight.items() if s not in target)
        full = [s for s in order if s not in target and unit * weight[s] > most * sizes[s]]
        if not full:
            return {s: target.get(s, unit * weight[s]) for s in order}
        target.update({s: most * sizes[s] for s in full})
    return target


@lru_cache(maxsize=1 << 16)
def _left_half(quota: tuple[int, ...], low: int, high: int, seed: int) -> tuple[int, ...]:
    """Blocks of each source that go to the left half of shards low..high-1."""
    middle = (low + high) // 2
    total = sum(quota)
    rng = np.random.default_rng([seed, low, high])
    return tuple(int(x) for x in rng.multivariate_hypergeometric(
        np.array(quota, np.int64), total * (middle - low) // (high - low), method="marginals"))


def shards_of(source: np.ndarray, draw: np.ndarray, quota: tuple[int, ...], shards: int, seed: int) -> np.ndarray:
    """The shard that block ``draw`` (from 0 to its source's quota) goes to."""
    out = np.empty(len(draw), np.int64)
    work = [(np.arange(len(draw)), draw.astype(np.int64), quota, 0, shards)]
    while work:
        rows, rank, have, low, high = work.pop()
        if not len(rows):
            continue
        if high - low == 1:
            out[rows] = low
            continue
        left = _left_half(have, low, high, seed)
        taken = np.array(left)[source[rows]]
        goes = rank < taken
        middle = (low + high) // 2
        work.append((rows[goes], rank[goes], left, low, middle))
        work.append((rows[~goes], rank[~goes] - taken[~goes],
                     tuple(h - x for h, x in zip(have, left)), middle, high))
    return out


def _place(docs: DataFrame, seed: int) -> Column:
    """Each row's place in the random order of its source, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[column(c) for c in docs.columns]), 1)


def _block(place: Column, blocks: Column) -> Column:
    return F.shiftright(F.shiftright(place, 31) * blocks, 32)


def _plan(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0,
          shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, **targets) -> tuple[DataFrame, list[dict]]:
    """The rows of ``plan_mix`` and each source's settings."""
    spark = docs.sparkSession
    sized = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(source).alias("source"),
                        F.size(word_array(column(text))).cast("long").alias("size"), _place(docs, seed).alias("place"))
    slim = stored(sized.select("source", "size", "place"), "sizes")
    sizes = {r[0]: r[1] for r in slim.groupBy("source").agg(F.sum("size")).collect()}
    target = source_targets(sizes, **targets)
    shards = _shards(target.values(), shard_words)
    # passes: whole passes over a source. The next one ends in block last, at place stop.
    settings = [{"number": k, "name": s, "source_size": sizes[s], "target": float(target[s]),
                 "passes": int(target[s] // sizes[s]) if sizes[s] else 0,
                 "blocks": max(-(-sizes[s] // block_words), SHARD_BLOCKS * shards), "last": -1, "stop": -1}
                for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))]
    schema = ("number int, name string, source_size long, target double, passes int, blocks long, "
              "last long, stop long")
    block = _block(F.col("place"), F.col("blocks")).alias("block")

    def with_settings(rows: DataFrame) -> DataFrame:
        known = spark.createDataFrame([tuple(s.values()) for s in settings], schema)
        return rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))

    placed = with_settings(slim).select("number", "size", "place", block, (
        F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
    order = Window.partitionBy("number").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy("number", "block", "rest").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(order.orderBy("block")), F.lit(0)))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select("number", "block", "before"))
    stops = (placed.join(ends, ["number", "block"]).groupBy("number", "block", "before", "rest", "place")
             .agg(F.sum("size").alias("words"))
             .withColumn("middle", F.col("before") + F.col("words") / 2
                         + F.coalesce(F.sum("words").over(order.orderBy("place")), F.lit(0)))
             .groupBy("number", "block")
             .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("stop")))
    for r in stops.collect():
        settings[r["number"]].update(last=r["block"], stop=-1 if r["stop"] is None else r["stop"])
    extra = (F.col("block") < F.col("last")) | ((F.col("block") == F.col("last")) & (F.col("place") <= F.col("stop")))
    return (with_settings(sized).select("*", block)
            .withColumn("copies", F.col("passes") + extra.cast("int"))), settings


def _shards(targets: Iterable[float], shard_words: int) -> int:
    return int(sum(targets) // shard_words) + 1


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0,
             shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, **targets) -> DataFrame:
    """``row`` (the input row), ``size`` (words), ``source_size``, ``target``
    and ``copies`` for every row of ``docs``; ``targets`` go to
    ``source_targets``.

    Null texts have size 0. A source's copies hold its target to within one
    document. Rows equal in every column stand or fall together; rows of
    sources without a word are not taken. The result depends only on the rows
    and ``seed``. The driver sees one row per source.
    """
    rows, _ = _plan(docs, text, source, seed, shard_words, block_words, **targets)
    return rows.select("row", "size", "source_size", "target", "copies")


def _deal(rows: DataFrame, settings: list[dict], seed: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The copies that ``_plan`` takes, dealt to shards and shuffled."""
    shards = _shards((s["target"] for s in settings), shard_words)
    quota = tuple(s["passes"] * s["blocks"] + s["last"] + 1 for s in settings)

    @F.pandas_udf("long")
    def shard(number: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series(shards_of(number.to_numpy(), draw.to_numpy(), quota, shards, seed))

    copies = rows.where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return (copies.select("row", F.xxhash64("place", "copy").alias("order"),
                          shard("number", F.col("copy") * F.col("blocks") + F.col("block")).cast("int").alias("shard"))
            .repartitionById(shards, "shard").sortWithinPartitions("order").select("row.*"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0,
                  shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, **targets) -> DataFrame:
    """The mixed corpus: rows of ``docs``, columns unchanged, each as often as
    ``plan_mix`` takes it, dealt to shards and shuffled within each shard."""
    rows, settings = _plan(docs, text, source, seed, shard_words, block_words, **targets)
    return _deal(rows, settings, seed, shard_words)


def mixed_words(docs: DataFrame, key: str = "doc_id", seed: int = 0, shard_words: int = SHARD_WORDS,
                **settings) -> DataFrame:
    """Make and store the mix, and count in it how many words it takes from
    every row of ``docs``: ``key``, ``size``, ``source_size``, ``target`` and
    ``taken``. ``settings`` go to ``plan_mix``.

    Rows equal in every column have equal shares of their copies.
    """
    def identity(row: Column) -> list[Column]:  # 128 bits; a null counts in its place
        nulls = [row.getField(c).isNull() for c in docs.columns]
        return [F.xxhash64(F.lit(k), row, *nulls).alias(f"h{k}") for k in (1, 2)]

    rows, sources = _plan(docs, seed=seed, shard_words=shard_words, **settings)
    mixed = stored(_deal(rows, sources, seed, shard_words), "mix", compression="zstd")
    given = stored(rows.select(F.col("row").getField(key).alias("key"), "size", "source_size", "target",
                               *identity(F.col("row"))), "given")
    found = mixed.select(F.struct(*[column(c) for c in mixed.columns]).alias("row")).select(*identity(F.col("row")))
    copies = (given.select("h1", "h2", F.lit(1).alias("rows"), F.lit(0).alias("copies"))
              .unionByName(found.select("h1", "h2", F.lit(0).alias("rows"), F.lit(1).alias("copies")))
              .groupBy("h1", "h2").agg((F.sum("copies") / F.sum("rows")).cast("long").alias("copies"))
              .where("copies > 0"))
    return given.join(copies, ["h1", "h2"], "left").select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's
    size and target."""
    return mixed_words(load_table(spark, tables_dir, "documents"))
