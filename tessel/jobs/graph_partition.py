"""Graph partitioning over adjacency text files.

``bfs`` runs breadth-first search from the first ten distinct vertices (in
file and line order) for 8 rounds, snapshots the vertex state of every round
under the work folder (a rerun resumes from the last complete snapshot) and
writes ``seed<TAB>count`` lines. ``labels`` spreads labels for 6 rounds and
prints ``(seed,count)`` lines.

    spark-submit -m tessel.jobs.graph_partition bfs GRAPH WORK OUT
    spark-submit -m tessel.jobs.graph_partition labels GRAPH
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessel.jobs.common import load_adjacency
from tessel.operators import graph as G
from tessel.sources.sinks import partition_size_lines, write_lines
from tessel.sources.snapshots import RoundStore

SEEDS = 10


def _graph(spark: SparkSession, graph_path, quarantine_path: str | None):
    adj = load_adjacency(spark, graph_path, quarantine_path).cache()
    seeds = G.first_distinct_vertices(adj, SEEDS, ("file_name", "line_no"))
    return adj, seeds


def bfs(spark: SparkSession, graph_path, work_dir: str, out_dir: str, rounds: int = 8) -> DataFrame:
    """Write partition sizes to ``out_dir``; return ``seed, n``.

    Invalid lines go to ``work_dir/quarantine``, one folder an attempt, and round snapshots to
    ``work_dir/rounds``.
    """
    work = work_dir.rstrip("/")
    store = RoundStore(spark, f"{work}/rounds")
    # A folder for each attempt, so that one cut short never blocks the next.
    q = f"{work}/quarantine/attempt={uuid.uuid4().hex[:12]}"
    adj, seeds = _graph(spark, graph_path, q)
    try:
        state = G.bfs_partition(adj, seeds, rounds, store=store)
        sizes = G.partition_sizes(state).cache()
        write_lines(partition_size_lines(sizes, "tab"), out_dir)
        return sizes
    finally:
        adj.unpersist()


def labels(spark: SparkSession, graph_path, rounds: int = 6, quarantine_path: str | None = None,
           out=print) -> DataFrame:
    """Print ``(seed,count)`` lines through ``out``; return ``seed, n``."""
    adj, seeds = _graph(spark, graph_path, quarantine_path)
    try:
        state = G.bfs_partition(adj, seeds, rounds)
        sizes = G.partition_sizes(state).cache()
        for r in partition_size_lines(sizes, "tuple").orderBy("seed").select("line").collect():
            out(r["line"])
        return sizes
    finally:
        adj.unpersist()


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("bfs")
    b.add_argument("graph")
    b.add_argument("work")
    b.add_argument("out")
    b.add_argument("--rounds", type=int, default=8)
    la = sub.add_parser("labels")
    la.add_argument("graph")
    la.add_argument("--rounds", type=int, default=6)
    la.add_argument("--quarantine")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("graph-partition").getOrCreate()
    if a.cmd == "bfs":
        bfs(spark, a.graph, a.work, a.out, a.rounds)
    else:
        labels(spark, a.graph, a.rounds, a.quarantine)


if __name__ == "__main__":
    main()
