"""k-means operators against hand-computed cases and a NumPy brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import tessel.functions.nearest as N
from tessel.functions.nearest import Centroids, NearestSpec, block_partials, cluster_partials, nearest_columns, point_blocks
from tessel.operators import clustering as K
from tessel.sources.snapshots import RoundStore


def pts(spark, xy):
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(xy)],
                                 "point_id bigint, x double, y double")


def brute_nearest(xy, c: Centroids):
    xy = np.asarray(xy, dtype=float)
    d = np.sqrt((xy[:, :1] - c.cx[None, :]) ** 2 + (xy[:, 1:] - c.cy[None, :]) ** 2)
    return c.pos[np.argmin(d, axis=1)], d


def test_tie_goes_to_lowest_pos(spark):
    c = Centroids.from_rows([(3, 0.0, 0.0), (1, 2.0, 0.0), (2, 1.0, 5.0)])
    for method in ("arrow", "sql"):
        got = K.assign_nearest(pts(spark, [(1, 0), (0.4, 0), (1.9, 0)]), c, method=method)
        assert [r.pos for r in got.orderBy("point_id").collect()] == [1, 3, 1]


def test_empty_and_duplicate_centroids_vanish(spark):
    c = Centroids.from_rows([(0, 0.0, 0.0), (1, 0.0, 0.0), (2, 100.0, 100.0), (3, 10.0, 0.0)])
    got = {r.pos: (r.cx, r.cy, r.n) for r in
           K.kmeans_step(pts(spark, [(1, 1), (-1, -1), (9, 0), (9, 0)]), c).collect()}
    assert got == {0: (0.0, 0.0, 2), 3: (9.0, 0.0, 2)}


@pytest.mark.parametrize("rows", [[], [(0, None, 1.0)], [(0, float("nan"), 1.0)],
                                  [(0, 1.0, float("inf"))]])
def test_bad_centroid_sets_fail(spark, rows):
    df = spark.createDataFrame([("s", p, a, b) for p, a, b in rows],
                               "set_name string, pos int, cx double, cy double")
    with pytest.raises(K.BadCentroids):
        K.load_centroid_set(df, "s")


def test_arrow_and_sql_paths_agree_with_brute_force(spark):
    rng = np.random.default_rng(5)
    xy = np.round(rng.uniform(-20, 120, size=(3000, 2)) * 4) / 4
    c = Centroids.from_rows([(i, float(a), float(b)) for i, (a, b) in
                             enumerate(np.round(rng.uniform(0, 100, size=(37, 2))))])
    want, _ = brute_nearest(xy, c)
    df = pts(spark, xy).repartition(5)
    for method in ("arrow", "sql"):
        got = K.assign_nearest(df, c, method=method).orderBy("point_id").collect()
        assert [r.pos for r in got] == list(want)


def test_chunked_search_and_second_nearest(spark, monkeypatch):
    # Force several centroid chunks and small blocks to exercise the merging.
    monkeypatch.setattr(N, "_CHUNK", 7)
    monkeypatch.setattr(N, "_BLOCK_CELLS", 50)
    rng = np.random.default_rng(9)
    xy = np.round(rng.uniform(0, 50, size=(500, 2)))
    c = Centroids.from_rows([(i * 2, float(a), float(b)) for i, (a, b) in
                             enumerate(np.round(rng.uniform(0, 50, size=(30, 2))))])
    spec = NearestSpec(c, pos="p1", dist="d1", pos2="p2", dist2="d2")
    got = nearest_columns(pts(spark, xy), [spec]).orderBy("point_id").collect()
    _, d = brute_nearest(xy, c)
    order = np.lexsort((np.broadcast_to(c.pos, d.shape), d), axis=1)
    for r, o, drow in zip(got, order, d):
        assert (r.p1, r.p2) == (c.pos[o[0]], c.pos[o[1]])
        assert r.d1 == drow[o[0]] and r.d2 == drow[o[1]]


def test_single_centroid_has_no_second(spark):
    c = Centroids.from_rows([(4, 1.0, 1.0)])
    r = nearest_columns(pts(spark, [(0, 0)]), [NearestSpec(c, pos="p", pos2="q", dist2="e")]).first()
    assert (r.p, r.q, r.e) == (4, None, None)


def test_combined_sums_equal_means_and_ignore_partitioning(spark):
    rng = np.random.default_rng(1)
    xy = np.round(rng.uniform(0, 100, size=(2000, 2)) * 1024) / 1024
    c = Centroids.from_rows([(i, 10.0 * i, 10.0 * i) for i in range(10)])
    base = pts(spark, xy)
    means = sorted(K.cluster_means(K.assign_nearest(base, c)).collect())
    for parts in (1, 3, 11):
        df = base.repartition(parts).withColumn("batch_id", base.point_id % 4)
        merged = K.merge_cluster_sums(K.cluster_sums(K.assign_nearest(df, c), by=("batch_id",)))
        assert sorted(merged.select("pos", "cx", "cy", "n").collect()) == means


def test_kmeans_resumes_after_a_stop(spark, tmp_path):
    rng = np.random.default_rng(2)
    df = pts(spark, np.round(rng.uniform(0, 100, size=(1500, 2)) * 1024) / 1024)
    c = Centroids.from_rows([(i, 5.0 + 9 * i, 50.0) for i in range(9)])
    whole = K.kmeans(df, c, 5)
    store = RoundStore(spark, str(tmp_path / "rounds"))
    K.kmeans(df, c, 2, store=store)
    assert store.last_round() == 2
    resumed = K.kmeans(df, c, 5, store=store)
    assert store.last_round() == 5
    assert resumed.centroids.rows() == whole.centroids.rows()
    assert resumed.counts == whole.counts


def test_kmeans_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(3)
    xy = np.round(rng.uniform(0, 100, size=(1200, 2)) * 1024) / 1024
    c = Centroids.from_rows([(i, float(a), float(b)) for i, (a, b) in
                             enumerate(rng.uniform(0, 100, size=(12, 2)))])
    cur = c
    for _ in range(4):
        lab, _ = brute_nearest(xy, cur)
        rows = []
        for p in sorted(set(lab)):
            m = xy[lab == p]
            rows.append((p, float(m[:, 0].sum() / len(m)), float(m[:, 1].sum() / len(m))))
        cur = Centroids.from_rows(rows)
    got = K.kmeans(pts(spark, xy), c, 4)
    assert got.centroids.rows() == cur.rows()


def test_converged_run_is_a_fixed_point(spark):
    rng = np.random.default_rng(4)
    xy = np.round(rng.uniform(0, 100, size=(800, 2)) * 1024) / 1024
    df = pts(spark, xy)
    res = K.fit_kmeans(df, k=6)
    lab, _ = brute_nearest(xy, res.centroids)
    assert 1 <= len(res.centroids) <= 6
    for p, cx, cy in res.centroids.rows():
        m = xy[lab == p]
        assert len(m) == res.counts[p] >= 1
        assert cx == pytest.approx(m[:, 0].mean(), rel=1e-9)
        assert cy == pytest.approx(m[:, 1].mean(), rel=1e-9)


def test_many_sets_share_scans_and_match_single_runs(spark):
    rng = np.random.default_rng(6)
    df = pts(spark, np.round(rng.uniform(0, 100, size=(900, 2)) * 1024) / 1024)
    sets = {"a": Centroids.from_rows([(i, 10.0 * i, 20.0) for i in range(8)], "a"),
            "b": Centroids.from_rows([(0, 50.0, 50.0)], "b")}
    many = K.kmeans_many(df, sets, 3)
    for name, c in sets.items():
        one = K.kmeans(df, c, 3)
        assert many[name].centroids.rows() == one.centroids.rows()


def test_labelling_adds_no_shuffle(spark):
    c = Centroids.from_rows([(0, 0.0, 0.0), (1, 5.0, 5.0)])
    df = pts(spark, [(i, i) for i in range(64)]).repartition(spark.sparkContext.defaultParallelism)
    plan = K.assign_nearest(df, c)._jdf.queryExecution().executedPlan().toString()
    # The only exchange is the repartition made above.
    assert plan.count("Exchange") == 1


def test_no_finite_point_leaves_no_centroid(spark):
    points = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "x double, y double")
    start = Centroids.from_rows([(0, 0.0, 0.0), (1, 5.0, 5.0)])
    finite = K.finite_points(points)
    assert not len(K.kmeans(finite, start, 3).centroids)
    assert not len(K.kmeans_until_converged(finite, start)[0].centroids)
    assert len(K.kmeans_trace(finite, start, 3)) == 1
    assert K.kmeans_many(finite, {"a": start}, 3) == {}


def test_second_nearest_differs_when_squares_overflow(spark):
    points = spark.createDataFrame([(1e200, 0.0)], "x double, y double")
    start = Centroids.from_rows([(0, 0.0, 0.0), (1, 5.0, 5.0)])
    row = nearest_columns(points, [NearestSpec(start, pos2="pos2", dist2="dist2")]).first()
    assert (row["pos"], row["pos2"]) == (0, 1)


def test_every_distance_by_hand(spark):
    points = spark.createDataFrame([(0.0, 0.0), (3.0, 4.0)], "x double, y double")
    got = K.centroid_distances(points, Centroids.from_rows([(0, 0.0, 0.0), (4, 3.0, 0.0)]))
    assert sorted((r.x, r.pos, r.dist) for r in got.collect()) == [(0.0, 0, 0.0), (0.0, 4, 3.0), (3.0, 0, 5.0), (3.0, 4, 4.0)]


def test_tasks_return_one_row_per_centroid(spark):
    c = Centroids.from_rows([(0, 0, 0), (1, 9, 9)])
    df = pts(spark, [(i % 10, i % 10) for i in range(500)]).repartition(3)
    rows = cluster_partials(df, [(c, None)]).collect()
    assert len(rows) <= 6 and sum(r.n for r in rows) == 500


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    xy = np.vstack([rng.normal(m, 1.5, (20, 2)) for m in (0, 5, 12)] + [[[90.0, 90.0]]])
    c = Centroids.from_rows([(0, 0, 0), (2, 5, 5), (5, 12, 12), (7, 90, 90), (8, -500, 0)], "a")
    one = Centroids.from_rows([(0, 0, 0)], "one")
    got = K.silhouettes(pts(spark, xy.tolist()), {"a": c, "one": one})
    label = np.array([np.argmin(np.hypot(c.cx - x, c.cy - y)) for x, y in xy])
    d = ((xy[:, None] - xy) ** 2).sum(axis=2)
    values = []
    for i, own in enumerate(label):
        same = (label == own) & (np.arange(len(xy)) != i)
        if not same.any():
            values.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, label == other].mean() for other in set(label) - {own})
        values.append((b - a) / max(a, b))
    assert got["a"][0] == 4 and abs(got["a"][1] - np.mean(values)) < 1e-9
    assert got["one"] == (1, None)


def test_history_ends_when_no_point_moves(spark):
    df = pts(spark, [(0, 0), (1, 0), (4, 0), (10, 0), (11, 0)])
    got = K.kmeans_history(df, Centroids.from_rows([(0, 0, 0), (1, 1, 0)]))
    # The second centroid moves right; first 1 and then 4 change sides.
    assert got == [(1, None, None), (2, 1, None), (3, 1, None), (4, 0, None)]
    assert K.kmeans_history(df.limit(0), Centroids.from_rows([(0, 0, 0)])) == []


def test_daily_update_goes_on_after_the_last_saved_day(spark, tmp_path):
    day = [dt.datetime(2026, 3, d, 23, 59, tzinfo=dt.timezone.utc) for d in (1, 2, 4)]
    rows = [(0.0, 0.0, day[0]), (2.0, 0.0, day[0]), (4.0, 0.0, day[1]), (9.0, 0.0, day[2])]
    table = spark.createDataFrame(rows, "x double, y double, loaded_at timestamp")
    c = Centroids.from_rows([(0, 0, 0), (1, 10, 0)])
    store = RoundStore(spark, str(tmp_path / "days"))
    K.daily_update(table.where("x < 9"), c, store)
    got = sorted((r.day.day, r.pos, r.cx, r.n, r.total) for r in K.daily_update(table, c, store).collect())
    assert got == [(1, 0, 1.0, 2, 2), (1, 1, 10.0, 0, 0), (2, 0, 2.0, 1, 3), (2, 1, 10.0, 0, 0),
                   (4, 0, 2.0, 0, 3), (4, 1, 9.0, 1, 1)]


def test_store_refuses_other_centroids(spark, tmp_path):
    df = pts(spark, [(0, 0), (4, 0), (10, 0)])
    store = RoundStore(spark, str(tmp_path / "rounds"))
    K.kmeans(df, Centroids.from_rows([(0, 0, 0)]), 2, store=store)
    with pytest.raises(ValueError, match="another run"):
        K.kmeans(df, Centroids.from_rows([(0, 1, 0)]), 2, store=store)


def _blocks_of_two_clusters(spark):
    rng = np.random.default_rng(5)
    xy = np.round(np.concatenate([rng.normal(0, 3, (6000, 2)), rng.normal(20, 3, (6000, 2))]), 1)
    points = spark.createDataFrame(xy.tolist(), "x double, y double").coalesce(1)
    now = Centroids.from_rows([(0, 0, 0), (1, 20, 20), (2, 20, 20), (4, 9, 9)], "s")
    before = Centroids.from_rows([(0, 1, 0), (1, 20, 19), (2, 0, 1), (4, 12, 7)], "s")
    return points, [(now, before), (before, None)]


def test_blocks_give_the_sums_of_their_points(spark):
    points, lists = _blocks_of_two_clusters(spark)
    rows = lambda found: sorted(map(tuple, found.collect()))
    want, got = rows(cluster_partials(points, lists)), rows(block_partials(point_blocks(points), lists))
    assert len(want) == len(got)
    for a, b in zip(want, got):
        assert (a[0], a[1], a[4], a[5]) == (b[0], b[1], b[4], b[5])
        assert b[2:4] == pytest.approx(a[2:4], rel=1e-9) and b[6] == pytest.approx(a[6], rel=1e-9)


def test_blocks_near_one_centroid_are_added_without_their_points(spark):
    points, _ = _blocks_of_two_clusters(spark)
    far_apart = Centroids.from_rows([(0, -500, -500), (1, 10, 10)], "s")
    emptied = point_blocks(points).withColumn("xs", F.lit(b"")).withColumn("ys", F.lit(b""))
    assert [(r["pos"], r["n"]) for r in block_partials(emptied, [(far_apart, None)]).collect()] == [(1, 12000)]


def test_starting_centres_are_sought_in_parts_of_bounded_size(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    parts, fit = [], KMeans.fit
    monkeypatch.setattr(K, "_SEARCH_POINTS", 100)
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    points = spark.range(5000).selectExpr("double(id % 71) x", "double(id % 67) y").coalesce(1)
    assert 1 <= len(K.initial_centres(points, 5)) <= 5
    assert parts == [50]


def test_blocks_get_smaller_with_more_points_than_are_packed_together(spark, monkeypatch):
    monkeypatch.setattr(N, "_SORTED_POINTS", 2048)
    points = spark.range(0, 60000, 1, 4).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    blocks = K._persisted(points, "x", "y")
    n, area = blocks.agg(F.sum("n"), F.avg((F.col("right") - F.col("left")) * (F.col("high") - F.col("low")))).first()
    blocks.unpersist()
    assert n == 60000 and area < 0.02
