"""Parts of nearly equal size with few edges between them.

Vertices start in ranges of their ids. In each round every vertex looks at the
parts of its neighbours, and those that would cut fewer edges elsewhere want to
move there. Two neighbours may get in each other's way if one heads for the
part that the other leaves; then one of them waits. Of the rest each part takes
in as many as it has room for. So every round cuts fewer edges than the last,
and no part ever grows past its limit.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessel.operators.graph import distinct_edges
from tessel.operators.rounds import DealtEdges, Rounds
from tessel.operators.strong import ORDER_STEP, all_vertices

#: Slices of each part's newcomers, so that no task ranks them all.
SLICES = 1024


def ranked(vertices: DataFrame, rounds: Rounds) -> DataFrame:
    """``vertex_id`` and ``rank``, its place from 0 among all ids."""
    ranges = rounds.write(vertices.repartitionByRange("vertex_id").select("vertex_id", F.spark_partition_id().alias("range")))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # one row for each task that wrote
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("vertex_id")) - 1
    return ranges.join(F.broadcast(before), "range").select("vertex_id", (F.col("before") + place).alias("rank"))


def _wishes(state: DataFrame, links: DealtEdges, open_parts: list[int], parts: int) -> DataFrame:
    """``vertex_id``, ``part`` and ``to`` of vertices that cut fewer edges in an
    open part: in the one where they have most links, the lowest of equals."""
    pull = [F.sum(F.when(F.col("part") == p, F.col("weight")).otherwise(0)).alias(f"pull_{p}") for p in range(parts)]
    around = links.follow(state.select(F.col("vertex_id").alias("src"), "part")).groupBy(F.col("dst").alias("vertex_id")).agg(*pull)
    own: Column = F.get(F.array(*[f"pull_{p}" for p in range(parts)]), F.col("part"))
    best = F.array_max(F.array(*[F.struct(F.col(f"pull_{p}").alias("pull"), F.lit(-p).alias("part")) for p in open_parts]))
    return (state.join(around, "vertex_id").withColumn("best", best).where(F.col("best.pull") > own)
            .select("vertex_id", "part", (-F.col("best.part")).alias("to")))


def _undisturbed(wishes: DataFrame, links: DealtEdges, order: int) -> DataFrame:
    """``wishes`` without those that a neighbour's move could spoil and that
    come after that neighbour in ``order``."""
    turn = F.col("vertex_id").bitwiseXOR(F.lit(order))
    others = (links.follow(wishes.select(F.col("vertex_id").alias("src"), F.col("part").alias("leaves"),
                                         F.col("to").alias("joins"), turn.alias("turn")))
              .groupBy(F.col("dst").alias("vertex_id"), "leaves", "joins").agg(F.min("turn").alias("turn")))
    spoilt = ((F.col("leaves") == F.col("to")) | (F.col("joins") == F.col("part"))) & (F.col("turn") < turn)
    waiting = wishes.join(others, "vertex_id").where(spoilt).select("vertex_id").distinct()
    return wishes.join(waiting, "vertex_id", "left_anti")


def _admitted(moves: DataFrame, room: dict[int, int]) -> DataFrame:
    """As many of ``moves`` into each part as it has room for."""
    sliced = moves.withColumn("slice", F.pmod(F.xxhash64("vertex_id"), F.lit(SLICES)))
    sizes = sliced.groupBy("to", "slice").agg(F.count(F.lit(1)).alias("n"))  # at most SLICES rows for each part
    before = sizes.select("to", "slice", (F.sum("n").over(Window.partitionBy("to").orderBy("slice")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("to", "slice").orderBy("vertex_id"))
    rooms = F.get(F.array(*[F.lit(room.get(p, 0)) for p in range(max(room) + 1)]), F.col("to"))
    return (sliced.join(F.broadcast(before), ["to", "slice"]).withColumn("place", F.col("before") + place)
            .where(F.col("place") <= rooms).select("vertex_id", "to"))


def balanced_partition(adj: DataFrame, parts: int = 10, slack_percent: int = 10, settled_percent: float = 0.5) -> DataFrame:
    """``vertex_id`` and ``part``, from 0 to ``parts - 1``, of every declared or
    named vertex.

    A part holds at most ``slack_percent`` more than an even share of the
    vertices, rounded up. No more edges are cut than by even ranges of ids, and
    at most ``settled_percent`` of the vertices could still cut fewer by moving
    alone to a part below its limit. Repeated edges count once, self-loops, null
    lists and null entries not at all; an empty table gives no rows.
    """
    rounds = Rounds(adj.sparkSession, "balance")
    vertices, total = rounds.write_counted(all_vertices(adj), F.lit(True))
    state = rounds.write(ranked(vertices, rounds).select(
        "vertex_id", F.expr(f"int(rank * {parts} div {max(total, 1)})").alias("part")))
    edges = distinct_edges(adj).where("src != dst")
    links = DealtEdges(edges.union(edges.select("dst", "src")).groupBy("src", "dst")
                       .agg(F.count(F.lit(1)).alias("weight")), rounds)
    limit = -(-(100 + slack_percent) * total // (100 * parts))
    for turn in count(1):
        sizes = dict(map(tuple, state.groupBy("part").count().collect()))
        room = {p: limit - sizes.get(p, 0) for p in range(parts) if sizes.get(p, 0) < limit}
        if not room:
            return state
        wishes, n = rounds.write_counted(_wishes(state, links, sorted(room), parts), F.lit(True))
        if 100 * n <= settled_percent * total:
            return state
        moves = _admitted(_undisturbed(wishes, links, turn * ORDER_STEP % (1 << 63)), room)
        state = rounds.write(state.join(moves, "vertex_id", "left").select("vertex_id", F.coalesce("to", "part").alias("part")))
