"""Graph queries over the ``adjacency`` table (``vertex_id, line_no,
neighbors``). Seeds are the first ten distinct vertices in line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.operators import balance, cohesion, reach, strong
from tessel.operators import graph as G
from tessel.session import scratch_path
from tessel.sources.sinks import PARTITION_STYLES, partition_size_lines, write_lines
from tessel.sources.snapshots import RoundStore
from tessel.sources.tables import load_table

SEEDS = 10


def _adj(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "adjacency").select("vertex_id", "line_no", "neighbors")


def _seeds(adj: DataFrame, n: int = SEEDS) -> list[int]:
    return G.first_distinct_vertices(adj, n, ("line_no",))


def seed_vertices(spark: SparkSession, tables_dir: str, seeds: list[int] | None = None) -> DataFrame:
    """Seeds at depth 0 labelled with themselves; other vertices null."""
    adj = _adj(spark, tables_dir)
    return G.seed_vertices(adj, seeds if seeds is not None else _seeds(adj))


def neighbor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers from the seeded state to every distinct out-neighbour."""
    adj = _adj(spark, tables_dir)
    state = G.seed_vertices(adj, _seeds(adj))
    return G.neighbor_messages(state, G.distinct_edges(adj))


def merge_min_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One BFS round: seeded state merged with its offers by depth."""
    adj = _adj(spark, tables_dir)
    state = G.seed_vertices(adj, _seeds(adj))
    return G.merge_min_depth(state, G.neighbor_messages(state, G.distinct_edges(adj)))


def merge_keep_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label round: labelled vertices keep theirs, others take the
    lowest offer."""
    adj = _adj(spark, tables_dir)
    state = G.seed_vertices(adj, _seeds(adj))
    return G.merge_keep_label(state.select("vertex_id", "seed"),
                              G.neighbor_messages(state, G.distinct_edges(adj)))


def bfs_partition(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    """Nearest seed and hop distance within ``rounds`` hops."""
    adj = _adj(spark, tables_dir)
    return G.bfs_partition(adj, _seeds(adj), rounds)


def bfs_until_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BFS from the seeds until no new vertex is reached."""
    adj = _adj(spark, tables_dir)
    return G.bfs_partition(adj, _seeds(adj), None)


def propagate_labels(spark: SparkSession, tables_dir: str, rounds: int = 6) -> DataFrame:
    """Labels spread for ``rounds`` rounds; the first label sticks."""
    adj = _adj(spark, tables_dir)
    return G.propagate_labels(adj, _seeds(adj), rounds)


def partition_sizes(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    """Vertices per seed after partitioning; unreached under -1."""
    return G.partition_sizes(bfs_partition(spark, tables_dir, rounds))


def write_partition_sizes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          rounds: int = 8) -> DataFrame:
    """Partition sizes rendered in both styles and written, one folder per
    style, under ``out_dir`` (a new folder under the checkpoint root by
    default)."""
    out_dir = out_dir or scratch_path(spark, "partition-size-lines")
    # One row per seed plus one for unreached vertices: small by construction.
    rows = partition_sizes(spark, tables_dir, rounds).collect()
    sizes = spark.createDataFrame(rows, "seed bigint, n bigint")
    frames = []
    for style in PARTITION_STYLES:
        lines = partition_size_lines(sizes, style)
        write_lines(lines, f"{out_dir.rstrip('/')}/{style}")
        frames.append(lines.select(F.lit(style).alias("style"), "seed", "line"))
    return frames[0].unionByName(frames[1])


def bfs_resume_from_snapshot(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                             rounds: int = 8) -> DataFrame:
    """Eight BFS rounds with a snapshot per round; a rerun with the same
    ``store_dir`` resumes from the last completed snapshot."""
    adj = _adj(spark, tables_dir)
    store = RoundStore(spark, store_dir or scratch_path(spark, "bfs-rounds"))
    return G.bfs_partition(adj, _seeds(adj), rounds, store=store)


def snapshot_vertices(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                      rounds: int = 8) -> DataFrame:
    """Every round's vertex state (round 0 = seeds only), each written to its
    own folder and read back as the next round's input."""
    adj = _adj(spark, tables_dir)
    store = RoundStore(spark, store_dir or scratch_path(spark, "bfs-snapshots"))
    G.bfs_partition(adj, _seeds(adj), rounds, store=store)
    frames = [store.load(r).select(F.lit(r).alias("round"), "vertex_id", "seed", "depth")
              for r in range(rounds + 1)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bfs_depth_histogram(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    """Reached vertices per seed and hop distance."""
    return G.depth_histogram(bfs_partition(spark, tables_dir, rounds))


def bfs_frontier_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly reached vertices and their out-edges per round and seed, which is
    the join work each round of the search brings."""
    adj = _adj(spark, tables_dir)
    return G.frontier_sizes(adj, _seeds(adj))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex ranked by the link weight that reaches it."""
    return G.pagerank(_adj(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vertices that can all reach one another."""
    return strong.strongly_connected_components(_adj(spark, tables_dir))


def balanced_partition(spark: SparkSession, tables_dir: str, parts: int = 10) -> DataFrame:
    """Parts of nearly equal size with few edges between them."""
    return balance.balanced_partition(_adj(spark, tables_dir), parts)


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each vertex and how closely its neighbours are linked."""
    return cohesion.triangle_counts(_adj(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each vertex sits in the densely linked core of the graph."""
    return cohesion.core_numbers(_adj(spark, tables_dir))


def hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vertices within each number of hops, to see how many rounds a
    search needs."""
    return reach.hop_distances(_adj(spark, tables_dir))


def partition_edge_cut(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    """Distinct edges within and between partitions."""
    adj = _adj(spark, tables_dir)
    state = G.bfs_partition(adj, _seeds(adj), rounds)
    return G.edge_cut(state, adj)


def edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges with their list-entry counts."""
    return G.edge_list(_adj(spark, tables_dir))


def merge_vertex_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One adjacency row per vertex with the union of its lists."""
    return G.merge_vertex_lines(_adj(spark, tables_dir))


def degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in- and out-degree of every vertex."""
    return G.degree_table(_adj(spark, tables_dir))


def top_hubs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The vertices with the most distinct in-neighbours."""
    return G.top_hubs(_adj(spark, tables_dir), n)


def undeclared_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour ids that no line declares."""
    return G.undeclared_neighbors(_adj(spark, tables_dir))


def graph_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation report on the adjacency lines."""
    return G.line_quality(_adj(spark, tables_dir))
