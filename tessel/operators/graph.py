"""Graph partitioning by multi-source breadth-first search, plus graph checks.

The graph arrives as adjacency rows ``vertex_id, neighbors`` (a vertex may
have several rows; their lists are united). Edges are exploded and
de-duplicated once, hash-partitioned by source and persisted, so every BFS
round shuffles only the frontier's offers.

Vertex state is ``vertex_id, seed, depth``: a vertex's depth is its shortest
directed hop distance from any seed, and its seed the lowest seed id at that
distance; both are null while it is unreached. Round r joins the vertices
first reached in round r-1 (the frontier) with their out-edges, keeps the
lowest offered seed per target, and drops targets reached before. The
lowest seed of a frontier vertex is by induction the lowest seed at its
distance, so the minimum over offers is exact.

Each round writes only the vertices it reached, as Parquet in the shared
checkpoint folder, so a round costs what its frontier costs. Declared vertices
that no round reached join the state once, at the end. With a ``RoundStore``,
each round saves the whole vertex state instead, and a rerun resumes from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessel.session import scratch_path

_STATE = "vertex_id bigint, seed bigint, depth int"
#: Steps that a round of ``pagerank`` chooses from; with 1 it always gets nearer.
_STEPS = (0.54, 0.7, 1.0, 1.5, 2.0, 3.0, 4.5, 6.67)


def edge_entries(adj: DataFrame) -> DataFrame:
    """Every non-null list entry as ``src, dst`` (repeats kept)."""
    return (adj.select(F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst"))
            .where(F.col("dst").isNotNull()))


def edge_list(adj: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst`` with ``entries`` (list entries)."""
    return edge_entries(adj).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("entries"))


def distinct_edges(adj: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs."""
    return edge_entries(adj).distinct()


def declared_vertices(adj: DataFrame) -> DataFrame:
    """Distinct ``vertex_id`` values that some line declares."""
    return adj.select("vertex_id").where(F.col("vertex_id").isNotNull()).distinct()


def merge_vertex_lines(adj: DataFrame) -> DataFrame:
    """One row per vertex: earliest ``line_no``, line count and the sorted
    distinct union of its lists.

    Hub vertices with many lines are pre-merged map-side: each task reduces
    its own lines of a vertex to one distinct set before the shuffle.
    """
    entries = (adj.select("vertex_id", F.explode_outer("neighbors").alias("dst"))
               .where(F.col("dst").isNotNull())
               .groupBy("vertex_id")
               .agg(F.array_sort(F.collect_set("dst")).alias("neighbors")))
    lines = (adj.groupBy("vertex_id")
             .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).cast("int").alias("lines")))
    return (lines.join(entries, "vertex_id", "left")
            .select("vertex_id", "line_no", "lines",
                    F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))


def first_distinct_vertices(adj: DataFrame, n: int = 10,
                            order: Sequence[str] = ("line_no",)) -> list[int]:
    """The first ``n`` distinct vertex ids met in ``order``: each vertex's first
    line, then the first ``n`` of those."""
    first = adj.groupBy("vertex_id").agg(F.min(F.struct(*order)).alias("o"))
    return [r["vertex_id"] for r in first.orderBy("o").limit(max(n, 0)).collect()]


def seed_vertices(adj: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Initial state: seeds label themselves at depth 0, others are null."""
    is_seed = F.col("vertex_id").isin(list(seeds))
    return declared_vertices(adj).select(
        "vertex_id",
        F.when(is_seed, F.col("vertex_id")).alias("seed"),
        F.when(is_seed, F.lit(0)).alias("depth"))


def prepared_edges(adj: DataFrame) -> DataFrame:
    """Distinct edges, hash-partitioned by ``src`` and persisted for reuse."""
    return distinct_edges(adj).repartition("src").persist(StorageLevel.MEMORY_AND_DISK)


def neighbor_messages(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Each labelled vertex offers its seed to each out-neighbour one level
    deeper: ``vertex_id, sender_id, seed, depth``."""
    labelled = state.where(F.col("seed").isNotNull()).select(
        F.col("vertex_id").alias("src"), "seed", "depth")
    return (labelled.join(edges, "src")
            .select(F.col("dst").alias("vertex_id"), F.col("src").alias("sender_id"),
                    "seed", (F.col("depth") + 1).alias("depth")))


def merge_min_depth(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Each vertex keeps its shallowest label (lowest seed among equals)."""
    best = (messages.groupBy("vertex_id")
            .agg(F.min(F.struct("depth", "seed")).alias("m")))
    j = state.join(best, "vertex_id", "full_outer")
    own = F.when(F.col("seed").isNotNull(), F.struct("depth", "seed"))
    pick = F.least(own, F.col("m"))
    return j.select("vertex_id", pick["seed"].alias("seed"), pick["depth"].alias("depth"))


def merge_keep_label(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Labelled vertices keep their label; unlabelled ones take the lowest
    offered seed: ``vertex_id, seed``."""
    offers = messages.groupBy("vertex_id").agg(F.min("seed").alias("offer"))
    return (state.join(offers, "vertex_id", "full_outer")
            .select("vertex_id", F.coalesce("seed", "offer").alias("seed")))


def bfs_round(state: DataFrame, edges: DataFrame, r: int) -> DataFrame:
    """Round ``r``: label unreached targets of the depth ``r-1`` frontier."""
    frontier = state.where(F.col("depth") == r - 1).select(
        F.col("vertex_id").alias("src"), "seed")
    offers = (frontier.join(edges, "src")
              .groupBy(F.col("dst").alias("vertex_id"))
              .agg(F.min("seed").alias("offer")))
    j = state.join(offers, "vertex_id", "full_outer")
    return j.select(
        "vertex_id",
        F.coalesce("seed", "offer").alias("seed"),
        F.coalesce(F.col("depth"), F.when(F.col("offer").isNotNull(), F.lit(r))).alias("depth"))


def reached_vertices(adj: DataFrame, edges: DataFrame, seeds: Sequence[int],
                     rounds: int | None = None) -> DataFrame:
    """``vertex_id, seed, depth`` of every vertex within ``rounds`` directed
    hops of a seed (None: any number), each written in the round it was reached.

    The search ends early once a round reaches nothing new.
    """
    spark = adj.sparkSession
    base = scratch_path(spark, "bfs-frontiers")
    written: list[str] = []

    def write(found: DataFrame) -> DataFrame:
        written.append(f"{base}/depth-{len(written):05d}")
        found.write.mode("errorifexists").parquet(written[-1])
        return spark.read.schema(_STATE).parquet(written[-1])

    frontier = write(seed_vertices(adj, seeds).where(F.col("seed").isNotNull()))
    while (rounds is None or len(written) <= rounds) and not frontier.isEmpty():
        known = spark.read.schema(_STATE).parquet(*written).select("vertex_id")
        offers = (frontier.select(F.col("vertex_id").alias("src"), "seed").join(edges, "src")
                  .groupBy(F.col("dst").alias("vertex_id")).agg(F.min("seed").alias("seed")))
        frontier = write(offers.join(known, "vertex_id", "left_anti")
                         .withColumn("depth", F.lit(len(written))))
    return spark.read.schema(_STATE).parquet(*written)


def bfs_partition(adj: DataFrame, seeds: Sequence[int], rounds: int | None = 8,
                  store=None) -> DataFrame:
    """Nearest seed within ``rounds`` directed hops, with the hop count.

    ``rounds=None`` runs until no new vertex is reached. With a ``store``
    every round's state (round 0 is the seeded state) is written to its own
    folder and read back as the next round's input; a rerun resumes from the
    last completed round.
    """
    edges = prepared_edges(adj)
    try:
        if store is not None:
            return _snapshot_rounds(adj, edges, seeds, rounds, store)
        reached = reached_vertices(adj, edges, seeds, rounds)
    finally:
        edges.unpersist()
    # Written once, as callers read the state several times.
    path = scratch_path(adj.sparkSession, "bfs-state")
    (declared_vertices(adj).join(reached, "vertex_id", "full_outer").select("vertex_id", "seed", "depth")
     .write.mode("errorifexists").parquet(path))
    return adj.sparkSession.read.schema(_STATE).parquet(path)


def _snapshot_rounds(adj: DataFrame, edges: DataFrame, seeds: Sequence[int], rounds: int | None,
                     store) -> DataFrame:
    store.bind(f"bfs from {sorted(seeds)}")
    r = store.last_round(rounds)
    if r is None:
        r = 0
        state = store.save(r, seed_vertices(adj, seeds))
    else:
        state = store.load(r)
    while rounds is None or r < rounds:
        r += 1
        state = store.save(r, bfs_round(state, edges, r))
        if rounds is None and state.where(F.col("depth") == r).isEmpty():
            break
    return state


def frontier_sizes(adj: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Per round and seed of a search to its end: ``vertices`` newly reached and
    the ``edges`` leaving them, which the next round follows."""
    edges = prepared_edges(adj)
    try:
        reached = reached_vertices(adj, edges, seeds)
    finally:
        edges.unpersist()
    out = distinct_edges(adj).groupBy(F.col("src").alias("vertex_id")).agg(F.count(F.lit(1)).alias("out"))
    return (reached.join(out, "vertex_id", "left").groupBy(F.col("depth").alias("round"), "seed")
            .agg(F.count(F.lit(1)).alias("vertices"), F.coalesce(F.sum("out"), F.lit(0)).alias("edges")))


def pagerank(adj: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``vertex_id, rank`` over declared and named vertices; ranks sum to 1.

    Vertices without out-edges pass their rank on to all vertices alike. As they
    and the base share give every vertex the same, ranks are in proportion to
    weights of 1 plus what the in-neighbours pass on. ``missing`` is what a
    vertex's weight lacks to fulfil this. Each round adds it, times the step that
    leaves least missing, and finds what then lacks further on. Vertices that
    lack next to nothing wait, so later rounds follow few edges.

    Every rank is within ``tolerance`` (relative) of the exact one: if no vertex
    lacks more than a share of the 1 that each starts from, no weight is off by
    more than that share.
    """
    spark = adj.sparkSession
    base = scratch_path(spark, "pagerank")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{base}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{base}/{name}")

    enough = tolerance / 2  # a weight may be too high while the sum of all is too low
    waits = F.abs("missing") <= enough / 2
    # Short numbers take less room on the way; what rounding cuts off stays missing.
    part = F.when(~waits & (F.col("out") > 0), (F.col("missing") / F.col("out")).cast("float")).cast("double")
    sent = F.when(waits, 0.0).otherwise(F.coalesce(part * F.col("out"), "missing"))
    after = [F.col("missing") - step * (sent - F.col("got")) for step in _STEPS]
    edges = prepared_edges(adj)
    try:
        state = written(degree_table(adj).select("vertex_id", F.col("out_degree").alias("out"), F.lit(0.0).alias("weight"),
                                                 F.lit(1.0).alias("missing")), "vertices")
        if state.isEmpty():
            return state.select("vertex_id", F.col("weight").alias("rank"))
        for r in count(1):
            received = (state.select(F.col("vertex_id").alias("src"), part.alias("part")).where("part != 0").join(edges, "src")
                        .groupBy(F.col("dst").alias("vertex_id")).agg(F.sum("part").alias("got")))
            found = written(state.join(received, "vertex_id", "left")
                            .select(*state.columns, (damping * F.coalesce("got", F.lit(0.0))).alias("got")), f"round-{r:05d}")
            left = found.agg(*[F.struct(F.sum(F.abs(v)), F.max(F.abs(v))) for v in after]).first()
            best = min(range(len(_STEPS)), key=lambda k: left[k][0])
            state = found.select("vertex_id", "out", (F.col("weight") + _STEPS[best] * sent).alias("weight"), after[best].alias("missing"))
            if left[best][1] <= enough:
                weight = F.col("weight") + F.col("missing")
                return state.select("vertex_id", (weight / state.agg(F.sum(weight)).first()[0]).alias("rank"))
    finally:
        edges.unpersist()


def propagate_labels(adj: DataFrame, seeds: Sequence[int], rounds: int = 6) -> DataFrame:
    """Seed labels spread along directed edges for ``rounds`` rounds; the
    first label a vertex receives sticks (lowest seed among simultaneous
    offers): ``vertex_id, seed``.

    A vertex still unlabelled before round r can only be offered labels by
    in-neighbours labelled in round r-1, so this is exactly the BFS
    partition without the depth.
    """
    return bfs_partition(adj, seeds, rounds).select("vertex_id", "seed")


def partition_sizes(state: DataFrame) -> DataFrame:
    """Vertices per seed; unreached vertices are counted under -1."""
    return (state.groupBy(F.coalesce("seed", F.lit(-1).cast("bigint")).alias("seed"))
            .agg(F.count(F.lit(1)).alias("n")))


def depth_histogram(state: DataFrame) -> DataFrame:
    """Reached vertices per ``seed, depth``."""
    return (state.where(F.col("seed").isNotNull())
            .groupBy("seed", "depth").agg(F.count(F.lit(1)).alias("n")))


def edge_cut(state: DataFrame, adj: DataFrame) -> DataFrame:
    """Distinct edges counted per (source partition, target partition).

    Vertices outside the state (undeclared and unreached) count as -1. Edges
    are counted per source partition and target before the second join, so a
    hub reaches it as one row for each partition.
    """
    part = state.select("vertex_id", F.coalesce("seed", F.lit(-1).cast("bigint")).alias("p"))
    none = F.lit(-1).cast("bigint")
    e = (distinct_edges(adj).join(part.select(F.col("vertex_id").alias("src"), F.col("p").alias("src_seed")), "src", "left")
         .groupBy(F.coalesce("src_seed", none).alias("src_seed"), "dst").agg(F.count(F.lit(1)).alias("edges")))
    return (e.join(part.select(F.col("vertex_id").alias("dst"), F.col("p").alias("dst_seed")), "dst", "left")
            .groupBy("src_seed", F.coalesce("dst_seed", none).alias("dst_seed")).agg(F.sum("edges").alias("edges")))


def degree_table(adj: DataFrame) -> DataFrame:
    """Distinct out- and in-degree of every declared or named vertex."""
    e = distinct_edges(adj)
    out_d = e.groupBy(F.col("src").alias("vertex_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = e.groupBy(F.col("dst").alias("vertex_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    decl = declared_vertices(adj).withColumn("declared", F.lit(True))
    j = decl.join(out_d, "vertex_id", "full_outer").join(in_d, "vertex_id", "full_outer")
    return j.select("vertex_id",
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("declared", F.lit(False)).alias("declared"))


def top_hubs(adj: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` vertices with the most distinct in-neighbours, ranked."""
    in_d = (distinct_edges(adj).groupBy(F.col("dst").alias("vertex_id"))
            .agg(F.count(F.lit(1)).alias("in_degree")))
    top = in_d.orderBy(F.desc("in_degree"), F.asc("vertex_id")).limit(n)
    w = Window.orderBy(F.desc("in_degree"), F.asc("vertex_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vertex_id", "in_degree")


def undeclared_neighbors(adj: DataFrame) -> DataFrame:
    """List entries that no line declares, with referrers and entry counts.

    Entries are counted per neighbour before the join, so a hub is one row.
    """
    named = (edge_list(adj).groupBy(F.col("dst").alias("vertex_id"))
             .agg(F.count(F.lit(1)).alias("referrers"), F.sum("entries").alias("entries")))
    return named.join(declared_vertices(adj), "vertex_id", "left_anti")


def line_quality(adj: DataFrame) -> DataFrame:
    """One-row report on the adjacency lines."""
    # Without ANSI mode the size of a null list is -1, so null lists count as empty here.
    listed = F.coalesce("neighbors", F.array().cast("array<bigint>"))
    nn = F.filter(listed, lambda v: v.isNotNull())
    per_line = adj.select(
        "vertex_id",
        F.col("neighbors").isNull().cast("long").alias("null_list"),
        (F.col("neighbors").isNotNull() & (F.size(listed) == 0)).cast("long").alias("empty_list"),
        F.size(F.filter(listed, lambda v: v.isNull())).alias("null_entries"),
        F.size(F.filter(listed, lambda v: v == F.col("vertex_id"))).alias("self_loops"),
        (F.size(nn) - F.size(F.array_distinct(nn))).alias("repeated"))
    base = per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("vertex_id").alias("vertices"),
        F.sum("null_list").alias("null_lists"),
        F.coalesce(F.sum("empty_list"), F.lit(0)).alias("empty_lists"),
        F.sum("null_entries").cast("bigint").alias("null_entries"),
        F.sum("self_loops").cast("bigint").alias("self_loops"),
        F.sum("repeated").cast("bigint").alias("repeated_entries"))
    und = undeclared_neighbors(adj).agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("undeclared_entries"))
    # Both sides are single-row aggregates; a constant key pairs them.
    one = F.lit(1).alias("_one")
    return base.select("*", one).join(und.select("*", one), "_one").select(
        "lines", "vertices", (F.col("lines") - F.col("vertices")).alias("extra_lines"),
        F.coalesce("null_lists", F.lit(0)).cast("bigint").alias("null_lists"),
        F.col("empty_lists").cast("bigint").alias("empty_lists"),
        F.coalesce("null_entries", F.lit(0)).cast("bigint").alias("null_entries"),
        F.coalesce("self_loops", F.lit(0)).cast("bigint").alias("self_loops"),
        "undeclared_entries",
        F.coalesce("repeated_entries", F.lit(0)).cast("bigint").alias("repeated_entries"))
