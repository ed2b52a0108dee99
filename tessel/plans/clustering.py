"""Clustering queries over the ``points`` and ``centroid_sets`` tables.

Every function takes a session and the folder holding the tables and
returns a DataFrame. A centroid set is read and validated before any point
is touched, so a bad set fails the query without scanning the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.nearest import NearestSpec, nearest_columns
from tessel.operators import clustering as K
from tessel.session import scratch_path
from tessel.sources.snapshots import RoundStore
from tessel.sources.tables import load_table

DEFAULT_SET = "grid_10x10"


def _centroids(spark: SparkSession, tables_dir: str, set_name: str):
    return K.load_centroid_set(load_table(spark, tables_dir, "centroid_sets"), set_name)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.finite_points(load_table(spark, tables_dir, "points"))


def centroid_distances(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Distance from every point row to every centroid of the set."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("point_id", "x", "y")
    return K.centroid_distances(pts, c).select("point_id", "x", "y", "pos", "dist")


def assign_nearest(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET,
                   method: str = "arrow") -> DataFrame:
    """Every point row labelled with its nearest centroid's ``pos``."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("point_id", "batch_id", "x", "y")
    return K.assign_nearest(pts, c, method=method)


def cluster_means(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Mean position and size of the points nearest to each centroid."""
    c = _centroids(spark, tables_dir, set_name)
    return K.cluster_means(K.assign_nearest(_points(spark, tables_dir).select("x", "y"), c))


def cluster_sums(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per load batch and centroid: coordinate sums and counts."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("batch_id", "x", "y")
    return K.cluster_sums(K.assign_nearest(pts, c), by=("batch_id",))


def merge_cluster_sums(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per-batch partial sums merged into count-weighted means."""
    return K.merge_cluster_sums(cluster_sums(spark, tables_dir, set_name))


def kmeans_step(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One Lloyd step from the given set."""
    c = _centroids(spark, tables_dir, set_name)
    return K.kmeans_step(_points(spark, tables_dir).select("x", "y"), c)


def kmeans(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET,
           rounds: int = 5) -> DataFrame:
    """``rounds`` Lloyd steps from the given set, no convergence test."""
    c = _centroids(spark, tables_dir, set_name)
    res = K.kmeans(_points(spark, tables_dir), c, rounds)
    return K.result_frame(spark, res)


def kmeans_resume_from_round(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                             set_name: str = DEFAULT_SET, rounds: int = 5) -> DataFrame:
    """Five rounds that save the centroids after each round; rerunning with
    the same ``store_dir`` resumes after the last saved round."""
    c = _centroids(spark, tables_dir, set_name)
    store = RoundStore(spark, store_dir or scratch_path(spark, "kmeans-rounds"))
    res = K.kmeans(_points(spark, tables_dir), c, rounds, store=store)
    return K.result_frame(spark, res)


def kmeans_until_converged(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET,
                           max_rounds: int = 100) -> DataFrame:
    """Lloyd steps until no point changes its nearest centroid."""
    c = _centroids(spark, tables_dir, set_name)
    res, rounds = K.kmeans_until_converged(_points(spark, tables_dir), c, max_rounds)
    return K.result_frame(spark, res).withColumn("rounds", F.lit(rounds).cast("int"))


def kmeans_per_batch(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One Lloyd step computed separately within each load batch."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("batch_id", "x", "y")
    return K.cluster_means(K.assign_nearest(pts, c), by=("batch_id",))


def kmeans_cost(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per centroid: points, within-cluster squared error and largest distance."""
    c = _centroids(spark, tables_dir, set_name)
    lab = K.assign_nearest(_points(spark, tables_dir).select("x", "y"), c, dist="dist", d2="d2")
    return lab.groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum("d2").alias("sse"),
                                  F.max("dist").alias("max_dist"))


def approx_cluster_distance_quantiles(spark: SparkSession, tables_dir: str,
                                      set_name: str = DEFAULT_SET,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile distance per cluster.

    ``percentile_approx`` keeps a bounded sketch per cluster, merged across
    tasks, so a cluster holding most points costs no more memory than a
    small one.
    """
    c = _centroids(spark, tables_dir, set_name)
    lab = K.assign_nearest(_points(spark, tables_dir).select("x", "y"), c, dist="dist")
    q = F.percentile_approx("dist", [0.5, 0.95], accuracy)
    return (lab.groupBy("pos").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("pos", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def nearest_two_margin(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Nearest and second-nearest centroid per point and the distance gap."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("point_id", "x", "y")
    spec = NearestSpec(c, pos="pos1", dist="d1", pos2="pos2", dist2="d2")
    return (nearest_columns(pts, [spec])
            .select("point_id", "pos1", "d1", "pos2", "d2",
                    (F.col("d2") - F.col("d1")).alias("margin")))


def far_points(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET,
               threshold: float = 25.0) -> DataFrame:
    """Point rows farther than ``threshold`` from every centroid."""
    c = _centroids(spark, tables_dir, set_name)
    pts = _points(spark, tables_dir).select("point_id", "batch_id", "x", "y")
    return K.assign_nearest(pts, c, dist="dist").where(F.col("dist") > F.lit(float(threshold)))


def best_centroid_set(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """Five rounds from every usable set, ranked by final squared error.

    All sets share each scan of the points, so the cost is ``rounds + 1``
    scans however many sets there are.
    """
    sets = K.usable_sets(load_table(spark, tables_dir, "centroid_sets"))
    pts = _points(spark, tables_dir).select("x", "y")
    if not sets:
        return spark.createDataFrame([], "set_name string, k_start int, k_end int, sse double, best boolean")
    final = K.kmeans_many(pts, sets, rounds)
    sse = K.sse_many(pts, {n: r.centroids for n, r in final.items()})
    rows = sorted((n, len(sets[n]), len(final[n].centroids), sse[n]) for n in final)
    best = min(rows, key=lambda r: (r[3], r[0]))[0] if rows else None
    return spark.createDataFrame([(n, ks, ke, s, n == best) for n, ks, ke, s in rows],
                                 "set_name string, k_start int, k_end int, sse double, best boolean")


def kmeans_fit_learned(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Up to k centres fitted with no given start; a fixed point of Lloyd's
    step, so each centre is the mean of the points nearest to it."""
    res = K.fit_kmeans(_points(spark, tables_dir), k)
    return K.result_frame(spark, res)


def kmeans_round_trace(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET,
                       rounds: int = 5) -> DataFrame:
    """Per-round diagnostics of a fixed-round run."""
    c = _centroids(spark, tables_dir, set_name)
    trace = K.kmeans_trace(_points(spark, tables_dir), c, rounds)
    return spark.createDataFrame(
        [(t["round"], t["k_in"], t["k_out"], t["moved"], t["sse"], t["max_shift"]) for t in trace],
        "round int, k_in int, k_out int, moved bigint, sse double, max_shift double")


def kmeans_until_converged_trace(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Moved points per round of a run followed to its end, which tells slow
    convergence from a cycle."""
    c = _centroids(spark, tables_dir, set_name)
    return spark.createDataFrame(K.kmeans_history(_points(spark, tables_dir), c),
                                 "round int, moved bigint, repeats int")


def kmeans_silhouette(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """Mean silhouette after ``rounds`` steps from every usable set, to choose
    the number of clusters."""
    sets = K.usable_sets(load_table(spark, tables_dir, "centroid_sets"))
    pts = _points(spark, tables_dir).select("x", "y")
    final = K.kmeans_many(pts, sets, rounds) if sets else {}
    found = K.silhouettes(pts, {n: r.centroids for n, r in final.items()})
    return spark.createDataFrame([(n, *found.get(n, (0, None))) for n in sets],
                                 "set_name string, k int, silhouette double")


def kmeans_daily_update(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        set_name: str = DEFAULT_SET) -> DataFrame:
    """Centroids moved by each day's newly loaded points alone; a rerun with the
    same ``store_dir`` goes on after the last saved day."""
    c = _centroids(spark, tables_dir, set_name)
    store = RoundStore(spark, store_dir or scratch_path(spark, "kmeans-days"))
    return K.daily_update(_points(spark, tables_dir).select("x", "y", "loaded_at"), c, store)
