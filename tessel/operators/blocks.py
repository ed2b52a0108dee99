"""Sparse products written block by block of output rows.

For products too large for one job. A job writes as many neighbouring blocks as
yield a bounded number of products, each to a folder of its own, and then
records them as finished. A run that was stopped goes on with the blocks that
have no record; what an interrupted job left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.operators.matrix import multiply

#: Output rows of a block, and products after which a job ends.
BLOCK_ROWS, JOB_PAIRS = 1000, 1 << 26

_RECORD = "block bigint, attempt string, run string"
_CELLS = "i bigint, j bigint, v double, attempt string, block bigint"


class BlockStore:
    """Finished blocks under ``root``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, run: str):
        """``run`` says what the blocks hold. Raises ``ValueError`` if ``root``
        has blocks of another run."""
        self.spark, self.root, self.run = spark, root.rstrip("/"), run
        other = self.records().where(F.col("run") != run).first()
        if other is not None:
            raise ValueError(f"{self.root} holds blocks of another run: {other['run']}")

    def records(self) -> DataFrame:
        """``block``, ``attempt`` and ``run`` of every finished block."""
        try:
            return self.spark.read.schema(_RECORD).parquet(f"{self.root}/records")
        except AnalysisException:  # nothing finished yet
            return self.spark.createDataFrame([], _RECORD)

    def write(self, cells: DataFrame, blocks: list[int | None]) -> None:
        """Write ``cells`` (i, j, v, block) of all ``blocks`` and then one file
        with a record for each."""
        attempt = uuid.uuid4().hex
        cells.write.partitionBy("block").parquet(f"{self.root}/data/attempt={attempt}")
        (self.spark.createDataFrame([(b, attempt, self.run) for b in blocks], _RECORD)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/records"))

    def read(self) -> DataFrame:
        """``block, i, j, v`` of all finished blocks."""
        # Two runs at once may both finish a block; one of them counts.
        chosen = self.records().groupBy("block").agg(F.min("attempt").alias("attempt"))
        attempts = [r[0] for r in chosen.select("attempt").distinct().collect()]
        if not attempts:
            return self.spark.createDataFrame([], _CELLS).select("block", "i", "j", "v")
        cells = (self.spark.read.schema(_CELLS).option("basePath", f"{self.root}/data")
                 .parquet(*[f"{self.root}/data/attempt={a}" for a in attempts]).alias("c"))
        same = F.expr("c.block <=> k.block and c.attempt = k.attempt")
        return cells.join(chosen.alias("k"), same, "left_semi").select("block", "i", "j", "v")


def block_of(i: str, rows: int) -> str:
    """SQL for the block of row ``i``, rounded down; null for a null row."""
    return f"({i} - pmod({i}, {rows}L)) div {rows}L"


def block_pairs(m: DataFrame, n: DataFrame, rows: int) -> DataFrame:
    """``block`` and the ``pairs`` of entries that meet for it, from counts
    alone, for every block that has any."""
    left = m.groupBy(F.expr(block_of("i", rows)).alias("block"), F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("a"))
    right = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("b"))
    return left.join(right, "k").groupBy("block").agg(F.sum(F.col("a") * F.col("b")).alias("pairs"))


def jobs(pairs: list[tuple[int | None, int]], done: set[int | None], limit: int) -> list[list[int | None]]:
    """Unfinished blocks in rising order, null first, dealt into jobs of up to
    ``limit`` pairs. No finished block lies between those of a job."""
    out: list[list[int | None]] = []
    size = limit
    for block, n in sorted(pairs, key=lambda p: (p[0] is not None, p[0] or 0)):
        if block in done:
            size = limit
            continue
        if size + n > limit or out[-1] == [None]:
            out.append([])
            size = 0
        out[-1].append(block)
        size += n
    return out


def multiply_by_block(m: DataFrame, n: DataFrame, root: str, rows: int = BLOCK_ROWS, job_pairs: int = JOB_PAIRS) -> DataFrame:
    """The sparse product ``M x N`` as ``block, i, j, v``, where ``block`` is
    ``i / rows`` rounded down.

    Every job is one pass over the rows of M in its blocks and over N. A rerun
    with the same ``root`` goes on with the unfinished blocks. The driver holds
    one number for each block. Nulls are treated as in ``multiply``.
    """
    store = BlockStore(m.sparkSession, root, f"blocks of {rows} rows")
    done = {r["block"] for r in store.records().select("block").distinct().collect()}
    for blocks in jobs([tuple(r) for r in block_pairs(m, n, rows).collect()], done, job_pairs):
        mine = F.col("i").isNull() if blocks == [None] else F.col("i").between(blocks[0] * rows, blocks[-1] * rows + rows - 1)
        store.write(multiply(m.where(mine), n).withColumn("block", F.expr(block_of("i", rows))), blocks)
    return store.read()
