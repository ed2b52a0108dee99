"""Graph partitioning on small hand-drawn graphs and a brute-force BFS."""

from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators import graph as G
from tessel.sources.snapshots import RoundStore


def adjacency(spark, lines):
    return spark.createDataFrame([(v, i + 1, nb) for i, (v, nb) in enumerate(lines)],
                                 "vertex_id bigint, line_no bigint, neighbors array<bigint>")


def state_of(df):
    return {r.vertex_id: (r.seed, r.depth) for r in df.collect()}


def brute_bfs(lines, seeds, rounds):
    out = {}
    for v, nb in lines:
        out.setdefault(v, set()).update(x for x in (nb or []) if x is not None)
    best = {}
    for s in seeds:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            if rounds is not None and dist[u] >= rounds:
                continue
            for w in out.get(u, ()):
                if w not in dist:
                    dist[w] = dist[u] + 1
                    q.append(w)
        for v, d in dist.items():
            if v not in best or (d, s) < best[v]:
                best[v] = (d, s)
    ids = set(out) | set(best)
    return {v: ((best[v][1], best[v][0]) if v in best else (None, None)) for v in ids}


def test_diamond_tie_takes_lowest_seed(spark):
    # 5 and 2 both reach 9 in two hops; the lower seed wins.
    lines = [(5, [6]), (2, [3]), (6, [9]), (3, [9]), (9, [])]
    got = state_of(G.bfs_partition(adjacency(spark, lines), [5, 2], 8))
    assert got == {5: (5, 0), 2: (2, 0), 6: (5, 1), 3: (2, 1), 9: (2, 2)}


def test_rounds_bound_depth_and_neighbours_only_count_when_reached(spark):
    lines = [(1, [2]), (2, [3]), (3, [4]), (4, [77]), (8, [99])]
    got = state_of(G.bfs_partition(adjacency(spark, lines), [1], 3))
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 8: (None, None)}
    sizes = {r.seed: r.n for r in G.partition_sizes(G.bfs_partition(adjacency(spark, lines), [1], 4)).collect()}
    assert sizes == {1: 5, -1: 1}


def test_seed_keeps_depth_zero_and_repeated_lines_unite(spark):
    lines = [(1, [2, 2, 1]), (2, [1]), (1, [3, None]), (3, None), (4, [])]
    adj = adjacency(spark, lines)
    assert G.first_distinct_vertices(adj, 10) == [1, 2, 3, 4]
    got = state_of(G.bfs_partition(adj, [1, 2], 8))
    assert got == {1: (1, 0), 2: (2, 0), 3: (1, 1), 4: (None, None)}


def test_seed_zero_and_negative_ids(spark):
    lines = [(0, [-5]), (-5, [7])]
    got = state_of(G.bfs_partition(adjacency(spark, lines), [0], 8))
    assert got == {0: (0, 0), -5: (0, 1), 7: (0, 2)}


def test_random_graph_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    lines = []
    for v in rng.integers(0, 300, 260):
        nb = [int(x) for x in rng.integers(0, 330, rng.integers(0, 5))]
        lines.append((int(v), nb))
    adj = adjacency(spark, lines)
    seeds = G.first_distinct_vertices(adj, 10)
    for rounds in (1, 3, 8, None):
        assert state_of(G.bfs_partition(adj, seeds, rounds)) == brute_bfs(lines, seeds, rounds)


def test_one_round_merges_agree(spark):
    lines = [(1, [2, 3]), (4, [3, 5]), (3, [1]), (5, [])]
    adj = adjacency(spark, lines)
    state = G.seed_vertices(adj, [1, 4])
    msgs = G.neighbor_messages(state, G.distinct_edges(adj))
    by_depth = state_of(G.merge_min_depth(state, msgs))
    keep = {r.vertex_id: r.seed for r in G.merge_keep_label(state.select("vertex_id", "seed"), msgs).collect()}
    assert by_depth == {1: (1, 0), 4: (4, 0), 2: (1, 1), 3: (1, 1), 5: (4, 1)}
    assert keep == {k: v[0] for k, v in by_depth.items()}


def test_resume_from_snapshot_matches_uninterrupted(spark, tmp_path):
    rng = np.random.default_rng(12)
    lines = [(int(v), [int(x) for x in rng.integers(0, 120, 3)]) for v in rng.integers(0, 100, 100)]
    adj = adjacency(spark, lines)
    seeds = G.first_distinct_vertices(adj, 10)
    whole = state_of(G.bfs_partition(adj, seeds, 8))
    store = RoundStore(spark, str(tmp_path / "snap"))
    G.bfs_partition(adj, seeds, 3, store=store)
    # A round folder without a completion entry stands for an interrupted write.
    adj.limit(1).write.parquet(str(tmp_path / "snap" / "round-00004-interrupted"))
    assert store.last_round() == 3
    assert state_of(G.bfs_partition(adj, seeds, 8, store=store)) == whole
    assert sorted(store.completed()) == list(range(9))


def test_graph_reports(spark):
    lines = [(1, [2, 2, 1, None]), (1, [5]), (2, []), (3, None), (2, [9, 9])]
    adj = adjacency(spark, lines)
    q = G.line_quality(adj).first().asDict()
    assert q == {"lines": 5, "vertices": 3, "extra_lines": 2, "null_lists": 1, "empty_lists": 1,
                 "null_entries": 1, "self_loops": 1, "undeclared_entries": 3, "repeated_entries": 2}
    und = {r.vertex_id: (r.referrers, r.entries) for r in G.undeclared_neighbors(adj).collect()}
    assert und == {5: (1, 1), 9: (1, 2)}
    deg = {r.vertex_id: (r.out_degree, r.in_degree, r.declared) for r in G.degree_table(adj).collect()}
    assert deg == {1: (3, 1, True), 2: (1, 1, True), 3: (0, 0, True), 5: (0, 1, False), 9: (0, 1, False)}
    merged = {r.vertex_id: (r.line_no, r.lines, r.neighbors) for r in G.merge_vertex_lines(adj).collect()}
    assert merged == {1: (1, 2, [1, 2, 5]), 2: (3, 2, [9]), 3: (4, 1, [])}
    hubs = [(r.rank, r.vertex_id, r.in_degree) for r in G.top_hubs(adj, 2).collect()]
    assert hubs == [(1, 1, 1), (2, 2, 1)]


def test_bfs_equals_repeated_single_rounds(spark):
    rng = np.random.default_rng(21)
    lines = [(int(v), [int(x) for x in rng.integers(0, 90, 3)]) for v in rng.integers(0, 80, 70)]
    adj = adjacency(spark, lines)
    seeds = G.first_distinct_vertices(adj, 10)
    edges = G.distinct_edges(adj).cache()
    by_depth = G.seed_vertices(adj, seeds)
    by_label = by_depth.select("vertex_id", "seed")
    for _ in range(4):
        by_depth = G.merge_min_depth(by_depth, G.neighbor_messages(by_depth, edges)).cache()
        labelled = by_label.withColumn("depth", F.lit(0))
        by_label = G.merge_keep_label(by_label, G.neighbor_messages(labelled, edges)).cache()
    assert state_of(by_depth) == state_of(G.bfs_partition(adj, seeds, 4))
    assert {r.vertex_id: r.seed for r in by_label.collect()} == \
        {r.vertex_id: r.seed for r in G.propagate_labels(adj, seeds, 4).collect()}


def test_round_state_plan_stays_short(spark):
    rng = np.random.default_rng(22)
    lines = [(int(v), [int(x) for x in rng.integers(0, 60, 2)]) for v in rng.integers(0, 50, 50)]
    adj = adjacency(spark, lines)
    state = G.bfs_partition(adj, G.first_distinct_vertices(adj, 10), 8)
    # Each round is cut from its lineage: the result is a scan of the last
    # written round, with no join left in its plan.
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 0 and "Relation" in plan


def test_bfs_ignores_partitioning(spark):
    rng = np.random.default_rng(42)
    lines = [(int(v), [int(x) for x in rng.integers(0, 150, 3)]) for v in rng.integers(0, 120, 140)]
    adj = adjacency(spark, lines)
    seeds = G.first_distinct_vertices(adj, 10)
    base = state_of(G.bfs_partition(adj, seeds, 8))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 5):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            assert state_of(G.bfs_partition(adj.repartition(parts + 3), seeds, 8)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_frontier_sizes_count_new_vertices_and_their_edges(spark):
    # 3 is reached from 1 and 2 at once and counts for 1; 77 is declared nowhere.
    lines = [(1, [3, 3, 1]), (2, [3, 77]), (3, [4, 1]), (4, None), (9, [4])]
    got = {tuple(r) for r in G.frontier_sizes(adjacency(spark, lines), [1, 2]).collect()}
    assert got == {(0, 1, 1, 2), (0, 2, 1, 2), (1, 1, 1, 2), (1, 2, 1, 0), (2, 1, 1, 0)}


def test_pagerank_solves_the_rank_equations(spark):
    lines = [(1, [2, 2, 3]), (2, [3]), (3, [1, 3]), (4, [3, 50]), (5, None), (1, [4, None])]
    got = {r.vertex_id: r.rank for r in G.pagerank(adjacency(spark, lines)).collect()}
    out = {1: {2, 3, 4}, 2: {3}, 3: {1, 3}, 4: {3, 50}}
    ids = [1, 2, 3, 4, 5, 50]
    system, n = np.eye(6), len(ids)
    for c, u in enumerate(ids):
        for r, v in enumerate(ids):
            system[r, c] -= 0.85 * ((v in out[u]) / len(out[u]) if u in out else 1 / n)
    want = np.linalg.solve(system, np.full(n, 0.15 / n))
    assert sorted(got) == ids
    assert np.allclose([got[v] for v in ids], want, rtol=1e-3, atol=0)


def test_pagerank_needs_few_rounds_where_rank_stays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(G, "scratch_path", lambda spark, name: str(tmp_path / name))
    n = 300
    got = {r.vertex_id: r.rank for r in G.pagerank(adjacency(spark, [(v, [1]) for v in range(1, n + 1)])).collect()}
    assert np.allclose([got[1], got[2]], [1 - 0.15 * (n - 1) / n, 0.15 / n], rtol=1e-3, atol=0)
    assert len(list((tmp_path / "pagerank").glob("round-*"))) < 30


def test_store_refuses_other_seeds_and_returns_the_round_asked_for(spark, tmp_path):
    adj = adjacency(spark, [(1, [2]), (2, [3]), (3, [4]), (4, [])])
    store = RoundStore(spark, str(tmp_path / "rounds"))
    G.bfs_partition(adj, [1], 3, store=store)
    assert state_of(G.bfs_partition(adj, [1], 1, store=store)) == brute_bfs(
        [(1, [2]), (2, [3]), (3, [4]), (4, [])], [1], 1)
    with pytest.raises(ValueError, match="another run"):
        G.bfs_partition(adj, [2], 3, store=store)
