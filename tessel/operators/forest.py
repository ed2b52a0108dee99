"""Minimum spanning forests of matrices read as weighted graphs.

In each round every group of joined vertices picks its first link to another
group, in one strict order of all links, so the picked links never close a
cycle. Groups that picked each other's vertices merge, links inside a group go,
and of several between two groups only the first stays. At least half of the
groups go in each round. Every join meets one row for each group, so adaptive
execution can split the rows of a large group over several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators.rounds import Rounds


def weighted_links(entries: DataFrame) -> DataFrame:
    """``matrix, i, j, weight`` of every cell off the diagonal that isn't 0;
    repeated coordinates are added up, rows with a null or non-finite number dropped."""
    usable = F.col("i").isNotNull() & (F.abs("v") < float("inf"))  # false for null and NaN
    return (entries.where(usable & F.col("j").isNotNull() & (F.col("i") != F.col("j")))
            .groupBy("matrix", "i", "j").agg(F.sum("v").alias("weight")).where("weight != 0"))


def _merged(picks: DataFrame, rounds: Rounds) -> DataFrame:
    """``group`` and ``root``, the group that it merges into, from the group
    ``to`` that each ``group`` picked."""
    back = picks.select(F.col("group").alias("to"), F.col("to").alias("back"))
    # Following the picks ends with two groups that picked each other; the lower one is the root.
    mutual = (F.col("back") == F.col("group")) & (F.col("group") < F.col("to"))
    roots = rounds.write(picks.join(back, "to").select("group", F.when(mutual, F.col("group")).otherwise(F.col("to")).alias("root")))
    moved = 1
    while moved:  # each step doubles the way covered
        ahead = roots.select(F.col("group").alias("root"), F.col("root").alias("next"))
        roots, moved = rounds.write_counted(
            roots.join(ahead, "root").select("group", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
            F.col("moved"))
        roots = roots.select("group", "root")
    return roots


def minimum_spanning_forest(entries: DataFrame) -> DataFrame:
    """``matrix, i, j, weight`` of the links that join, at the lowest total
    weight, whatever the links of each matrix join.

    ``entries`` has ``matrix, i, j, v``; each cell of ``weighted_links`` is a
    two-way link of the vertices i and j. Links are taken in order of weight,
    then i, then j. An empty table gives no rows.
    """
    rounds = Rounds(entries.sparkSession, "forest")
    vertex = lambda end: F.struct("matrix", F.col(end).alias("v"))
    links, n = rounds.write_counted(weighted_links(entries).select(
        vertex("i").alias("a"), vertex("j").alias("b"), F.struct("weight", "i", "j").alias("link")), F.lit(True))
    chosen = [links.limit(0).select(F.col("a.matrix").alias("matrix"), "link")]
    while n:
        both = links.select(F.col("a").alias("group"), "link", F.col("b").alias("to")).union(links.select("b", "link", "a"))
        picks = rounds.write(both.groupBy("group").agg(F.min(F.struct("link", "to")).alias("pick"))
                             .select("group", "pick.link", "pick.to"))
        chosen.append(picks.select("group.matrix", "link"))
        roots = _merged(picks.select("group", "to"), rounds)
        joined = links
        for end in ("a", "b"):
            joined = joined.join(roots.select(F.col("group").alias(end), F.col("root").alias(f"{end}_root")), end)
        ends = [F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")]
        links, n = rounds.write_counted(joined.where("a_root != b_root").groupBy(*ends).agg(F.min("link").alias("link")), F.lit(True))
    return reduce(DataFrame.union, chosen).distinct().select("matrix", "link.i", "link.j", "link.weight")
