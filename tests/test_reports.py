"""Text renderings and the k-means reports with no SQL statement, checked
against Python computations on small made-up inputs."""

import math
import os

import numpy as np
import pytest

from tessel.functions.nearest import Centroids
from tessel.operators import clustering as K
from tessel.plans import clustering as PC
from tessel.plans import text as PT
from tessel.sources.sinks import centroid_lines, matrix_lines, partition_size_lines, write_lines


def test_number_text_forms(spark):
    df = spark.createDataFrame([(0, 5.0, -43.0), (1, 1e7, 0.001), (2, 1e-4, 123456.75),
                                (3, float("nan"), float("inf")), (4, 0.1 + 0.2, -0.0)],
                               "pos int, cx double, cy double")
    plain = {r.pos: r.line for r in centroid_lines(df, "plain").collect()}
    assert plain == {0: "5.0,-43.0", 1: "1.0E7,0.001", 2: "1.0E-4,123456.75",
                     3: "NaN,Infinity", 4: "0.30000000000000004,-0.0"}
    tup = {r.pos: r.line for r in centroid_lines(df, "tuple").collect()}
    assert tup[0] == "(5.0,-43.0)"
    for p, line in plain.items():
        x, y = line.split(",")
        assert (math.isnan(float(x)) and p == 3) or float(x) == df.collect()[p].cx


def test_size_and_cell_lines(spark, tmp_path):
    sizes = spark.createDataFrame([(-1, 3), (17, 120)], "seed bigint, n bigint")
    assert sorted(r.line for r in partition_size_lines(sizes, "tab").collect()) == ["-1\t3", "17\t120"]
    assert sorted(r.line for r in partition_size_lines(sizes, "tuple").collect()) == ["(-1,3)", "(17,120)"]
    cells = spark.createDataFrame([(1, 2, -43.0), (None, 3, 0.5), (4, 5, None)], "i bigint, j bigint, v double")
    lines = matrix_lines(cells)
    out = str(tmp_path / "cells")
    write_lines(lines, out)
    back = sorted(spark.read.text(out).collect())
    assert [r.value for r in back] == sorted(["1,2,-43.0", ",3,0.5", "4,5,"])
    with pytest.raises(Exception):
        write_lines(lines, out)  # never replaces an existing folder


def test_write_centroids_for_the_grid(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = PT.write_centroids(spark, d, out_dir=str(tmp_path / "c"))
    rows = spark.read.parquet(os.path.join(d, "centroid_sets.parquet")).where("set_name = 'grid_10x10'").collect()
    want = set()
    for r in rows:
        if r.cx is None or r.cy is None:
            continue
        want.add(("plain", r.pos, f"{r.cx!r},{r.cy!r}"))
        want.add(("tuple", r.pos, f"({r.cx!r},{r.cy!r})"))
    assert {tuple(r) for r in got.collect()} == want
    assert len(spark.read.text(str(tmp_path / "c" / "plain")).collect()) == len(want) // 2


def numpy_lloyd(xy, c: Centroids, rounds):
    trace, prev_lab, cur = [], None, c
    for r in range(1, rounds + 1):
        d = np.sqrt((xy[:, :1] - cur.cx[None, :]) ** 2 + (xy[:, 1:] - cur.cy[None, :]) ** 2)
        idx = np.argmin(d, axis=1)
        lab = cur.pos[idx]
        dx, dy = xy[:, 0] - cur.cx[idx], xy[:, 1] - cur.cy[idx]
        sse = float(np.sum(dx * dx + dy * dy))
        rows, shift = [], 0.0
        old = {p: (a, b) for p, a, b in cur.rows()}
        for p in sorted(set(lab)):
            m = xy[lab == p]
            a, b = m[:, 0].sum() / len(m), m[:, 1].sum() / len(m)
            rows.append((int(p), float(a), float(b)))
            shift = max(shift, math.hypot(a - old[p][0], b - old[p][1]))
        moved = None if prev_lab is None else int(np.sum(lab != prev_lab))
        trace.append((r, len(cur), len(rows), moved, sse, shift))
        prev_lab, cur = lab, Centroids.from_rows(rows)
    return trace, cur


def test_round_trace_and_convergence_match_numpy(spark):
    rng = np.random.default_rng(31)
    xy = np.round(rng.uniform(0, 100, size=(1500, 2)) * 1024) / 1024
    c = Centroids.from_rows([(i, float(a), float(b)) for i, (a, b) in
                             enumerate(rng.uniform(0, 100, size=(15, 2)))])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in xy], "x double, y double")
    got = K.kmeans_trace(df, c, 6)
    want, _ = numpy_lloyd(xy, c, 6)
    for g, w in zip(got, want):
        assert (g["round"], g["k_in"], g["k_out"], g["moved"]) == w[:4]
        assert g["sse"] == pytest.approx(w[4], rel=1e-9)
        assert g["max_shift"] == pytest.approx(w[5], rel=1e-9, abs=1e-12)
    res, rounds = K.kmeans_until_converged(df, c, 100)
    trace, final = numpy_lloyd(xy, c, rounds)
    assert trace[-1][3] == 0 and all(t[3] != 0 for t in trace[1:-1])
    assert res.centroids.rows() == final.rows()


def test_best_set_ranking_and_quantile_ranks(spark, tmp_path):
    # Made-up tables: two good sets, one with a NaN coordinate.
    rng = np.random.default_rng(32)
    xy = np.round(rng.uniform(0, 100, size=(2000, 2)) * 1024) / 1024
    folder = str(tmp_path / "tables")
    spark.createDataFrame([(i, 1, float(a), float(b)) for i, (a, b) in enumerate(xy)] + [(9999, 1, None, 1.0)],
                          "point_id bigint, batch_id bigint, x double, y double") \
        .write.parquet(os.path.join(folder, "points.parquet"))
    sets = [("four", i, 25.0 + 50 * (i // 2), 25.0 + 50 * (i % 2)) for i in range(4)]
    sets += [("one", 0, 50.0, 50.0), ("bad", 0, float("nan"), 1.0)]
    spark.createDataFrame(sets, "set_name string, pos int, cx double, cy double") \
        .write.parquet(os.path.join(folder, "centroid_sets.parquet"))
    got = {r.set_name: (r.k_start, r.k_end, r.best) for r in PC.best_centroid_set(spark, folder).collect()}
    assert got == {"four": (4, 4, True), "one": (1, 1, False)}

    q = PC.approx_cluster_distance_quantiles(spark, folder, set_name="four").collect()
    c = Centroids.from_rows([(p, a, b) for _, p, a, b in sets[:4]])
    lab, _ = K.assign_nearest(spark.createDataFrame([(float(a), float(b)) for a, b in xy], "x double, y double"),
                              c, dist="dist").toPandas()[["pos", "dist"]], None
    for r in q:
        ds = np.sort(lab[lab.pos == r.pos].dist.to_numpy())
        n = len(ds)
        assert r.n == n
        for qv, got_v in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(qv * n)
            ranks = np.nonzero(ds == got_v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= max(1, 0.01 * n)
