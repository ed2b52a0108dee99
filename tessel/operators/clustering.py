"""k-means building blocks over DataFrames of 2-D points.

Points are any DataFrame with double columns ``x`` and ``y``; other columns
pass through. Centroid lists are small and live on the driver as
``Centroids``; each Lloyd round ships them to the tasks, which label their
points and add them up at once, so only k rows leave a task. Only the k new
centroids come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.nearest import (
    Centroids, ClusterSpread, NearestSpec, block_partials, cluster_partials, nearest_columns, point_blocks,
    silhouette_partials,
)
from tessel.functions.parse import is_finite


#: Points in one task while starting centres are sought; each takes about 160 bytes there.
_SEARCH_POINTS = 1 << 20
_DAY_STATE = "day int, pos int, cx double, cy double, n bigint, total bigint, sum_x double, sum_y double"


class BadCentroids(ValueError):
    """The centroid list is empty or holds a null or non-finite coordinate."""


def finite_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Keep rows whose coordinates are both non-null and finite."""
    return points.where(F.col(x).isNotNull() & F.col(y).isNotNull()
                        & is_finite(F.col(x)) & is_finite(F.col(y)))


def load_centroid_set(centroid_sets: DataFrame, name: str) -> Centroids:
    """Collect one named set (``set_name, pos, cx, cy``) and validate it.

    Raises ``BadCentroids`` when the set has no rows or any coordinate is null
    or non-finite. Only the set's rows reach the driver.
    """
    rows = (centroid_sets.where(F.col("set_name") == name)
            .select("pos", "cx", "cy").collect())
    return validate_centroids(rows, name)


def validate_centroids(rows, name: str = "") -> Centroids:
    """Turn (pos, cx, cy) rows into ``Centroids`` or raise ``BadCentroids``."""
    if not rows:
        raise BadCentroids(f"centroid set {name!r} is empty")
    for p, cx, cy in rows:
        for v in (cx, cy):
            if v is None or not (abs(v) < float("inf")):
                raise BadCentroids(f"centroid set {name!r} has a bad coordinate at pos {p}")
    return Centroids.from_rows(rows, name)


def usable_sets(centroid_sets: DataFrame) -> dict[str, Centroids]:
    """Every set with at least one row and only finite coordinates.

    The per-set validity test runs as an aggregate; only the rows of usable
    sets are collected.
    """
    ok = (centroid_sets.groupBy("set_name")
          .agg(F.min(is_finite(F.col("cx")) & is_finite(F.col("cy"))).alias("ok"))
          .where(F.col("ok")))
    grouped: dict[str, list] = {}
    for r in centroid_sets.join(ok, "set_name").select("set_name", "pos", "cx", "cy").collect():
        grouped.setdefault(r["set_name"], []).append((r["pos"], r["cx"], r["cy"]))
    return {n: Centroids.from_rows(v, n) for n, v in sorted(grouped.items())}


def centroid_distances(points: DataFrame, c: Centroids, x: str = "x", y: str = "y") -> DataFrame:
    """One row per point and centroid with ``pos`` and ``dist``.

    The centroid list is a literal array exploded per row, so the product is
    formed map-side without a join.
    """
    arr = F.array(*[F.struct(F.lit(p).alias("pos"), F.lit(a).alias("cx"), F.lit(b).alias("cy"))
                    for p, a, b in c.rows()])
    e = points.select("*", F.inline(arr))
    dx = F.col(x) - F.col("cx")
    dy = F.col(y) - F.col("cy")
    return (e.withColumn("dist", F.sqrt(dx * dx + dy * dy))
            .drop("cx", "cy"))


def assign_nearest(points: DataFrame, c: Centroids, pos: str = "pos", dist: str | None = None,
                   d2: str | None = None, x: str = "x", y: str = "y",
                   method: str = "arrow") -> DataFrame:
    """Add the nearest centroid's id (and optionally distance) to each point."""
    return nearest_columns(points, [NearestSpec(c, pos=pos, dist=dist, d2=d2)], x, y, method)


def cluster_means(assigned: DataFrame, by: tuple[str, ...] = (), pos: str = "pos",
                  x: str = "x", y: str = "y") -> DataFrame:
    """Mean position and size of each labelled cluster; empty ones vanish."""
    return (assigned.groupBy(*by, pos)
            .agg(F.avg(x).alias("cx"), F.avg(y).alias("cy"), F.count(F.lit(1)).alias("n")))


def cluster_sums(assigned: DataFrame, by: tuple[str, ...] = (), pos: str = "pos",
                 x: str = "x", y: str = "y") -> DataFrame:
    """Mergeable per-cluster ``sum_x, sum_y, n``, optionally per ``by`` group."""
    return (assigned.groupBy(*by, pos)
            .agg(F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"), F.count(F.lit(1)).alias("n")))


def merge_cluster_sums(sums: DataFrame, by: tuple[str, ...] = (), pos: str = "pos") -> DataFrame:
    """Add partial sums and divide once: the count-weighted cluster means."""
    return (sums.groupBy(*by, pos)
            .agg((F.sum("sum_x") / F.sum("n")).alias("cx"),
                 (F.sum("sum_y") / F.sum("n")).alias("cy"),
                 F.sum("n").cast("bigint").alias("n")))


def _total(column: str):
    """The sum of a group's partial sums in ascending order, so that it doesn't
    depend on which task finished first."""
    return F.aggregate(F.array_sort(F.collect_list(column)), F.lit(0.0), lambda total, v: total + v)


def _round_sums(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("set_name", "pos")
            .agg(_total("sum_x").alias("sum_x"), _total("sum_y").alias("sum_y"), F.sum("n").alias("n"),
                 F.sum("moved").alias("moved"), _total("sse").alias("sse")))


def kmeans_step(points: DataFrame, c: Centroids) -> DataFrame:
    """One Lloyd step: ``pos, cx, cy, n`` of every centroid that got points."""
    return _round_sums(cluster_partials(points, [(c, None)])).select(
        "pos", (F.col("sum_x") / F.col("n")).alias("cx"), (F.col("sum_y") / F.col("n")).alias("cy"), "n")


@dataclass
class RoundResult:
    """Outcome of one Lloyd round for one centroid list."""

    centroids: Centroids
    counts: dict[int, int]
    moved: int | None = None
    sse: float | None = None
    k_in: int = 0


def _persisted(points: DataFrame, x: str, y: str) -> DataFrame:
    # In order of x the blocks get smaller the more points there are, so most lie near one centroid
    # alone and rounds skip their points. The row's number spreads equal points over several tasks.
    return point_blocks(points.select(x, y).sort(x, F.monotonically_increasing_id()), x, y).persist(StorageLevel.MEMORY_AND_DISK)


def lloyd_round(blocks: DataFrame, c: Centroids, prev: Centroids | None = None) -> RoundResult:
    """Run one round over ``point_blocks`` and collect its k result rows.

    When ``prev`` is given, the same pass also labels points against it and
    counts the points whose label differs (``moved``). Without a centroid left
    (no point had finite coordinates) there is nothing to label or move.
    """
    if not len(c):
        return RoundResult(c, {}, 0, 0.0)
    rows = _round_sums(block_partials(blocks, [(c, prev)])).collect()
    moved = None if prev is None else sum(r["moved"] for r in rows)
    return _result(c, rows, moved)


def _result(c: Centroids, rows, moved: int | None = None) -> RoundResult:
    new = Centroids.from_rows([(r["pos"], r["sum_x"] / r["n"], r["sum_y"] / r["n"]) for r in rows], c.name)
    return RoundResult(new, {r["pos"]: r["n"] for r in rows}, moved, sum(r["sse"] for r in rows), len(c))


def result_frame(spark: SparkSession, res: RoundResult) -> DataFrame:
    """``pos, cx, cy, n`` of a round's surviving centroids."""
    rows = [(p, a, b, res.counts[p]) for p, a, b in res.centroids.rows()]
    return spark.createDataFrame(rows, "pos int, cx double, cy double, n bigint")


def kmeans(points: DataFrame, c: Centroids, rounds: int = 5,
           x: str = "x", y: str = "y", store=None) -> RoundResult:
    """A fixed number of Lloyd rounds from the given centroids.

    Points are persisted once and every round rescans them. With a
    ``store`` (see ``tessel.sources.snapshots.RoundStore``) each round's
    centroids are saved, and a rerun from the same centroids resumes after the
    last saved round.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    pts = _persisted(points, x, y)
    try:
        start, res = 0, None
        if store is not None:
            store.bind(f"k-means from {c.digest()}")
            last = store.last_round(rounds)
            if last is not None:
                start, res = last, store.load_centroids(last, c.name)
        cur = res.centroids if res is not None else c
        for r in range(start + 1, rounds + 1):
            res = lloyd_round(pts, cur)
            if store is not None:
                store.save_centroids(r, res)
            cur = res.centroids
        return res
    finally:
        pts.unpersist()


def kmeans_until_converged(points: DataFrame, c: Centroids, max_rounds: int | None = 100,
                           x: str = "x", y: str = "y"
                           ) -> tuple[RoundResult, int]:
    """Lloyd rounds until a round moves no point, or ``max_rounds`` ran (None:
    no limit).

    Round r compares each point's label under the centroids of round r with
    its label under those of round r-1 in the same scan, so convergence needs
    no stored per-point state. Returns the last round and the rounds run.
    """
    pts = _persisted(points, x, y)
    try:
        prev, cur = None, c
        for r in count(1):
            res = lloyd_round(pts, cur, prev)
            if res.moved == 0 or r == max_rounds:
                return res, r
            prev, cur = cur, res.centroids
    finally:
        pts.unpersist()


def kmeans_trace(points: DataFrame, c: Centroids, rounds: int = 5,
                 x: str = "x", y: str = "y") -> list[dict]:
    """Per-round diagnostics: k_in, k_out, moved, sse and largest shift."""
    pts = _persisted(points, x, y)
    out = []
    try:
        prev, cur = None, c
        for r in range(1, rounds + 1):
            if not len(cur):
                break
            res = lloyd_round(pts, cur, prev)
            old = {p: (a, b) for p, a, b in cur.rows()}
            shift = 0.0
            for p, a, b in res.centroids.rows():
                oa, ob = old[p]
                shift = max(shift, ((a - oa) ** 2 + (b - ob) ** 2) ** 0.5)
            out.append({"round": r, "k_in": len(cur), "k_out": len(res.centroids),
                        "moved": res.moved, "sse": res.sse, "max_shift": shift})
            prev, cur = cur, res.centroids
        return out
    finally:
        pts.unpersist()


def kmeans_many(points: DataFrame, sets: dict[str, Centroids], rounds: int = 5,
                x: str = "x", y: str = "y") -> dict[str, RoundResult]:
    """Run ``rounds`` Lloyd rounds for several centroid lists at once.

    All lists share each scan of the points: a point is labelled once per
    list and the sums are grouped by ``(set_name, pos)``.
    """
    pts = _persisted(points, x, y)
    try:
        cur = dict(sets)
        results: dict[str, RoundResult] = {}
        for _ in range(rounds):
            if not cur:
                break
            rows: dict[str, list] = {n: [] for n in cur}
            for r in _round_sums(block_partials(pts, [(cs, None) for cs in cur.values()])).collect():
                rows[r["set_name"]].append(r)
            results = {n: _result(sets[n], found) for n, found in rows.items() if found}
            cur = {n: r.centroids for n, r in results.items()}
        return results
    finally:
        pts.unpersist()


def sse_many(points: DataFrame, sets: dict[str, Centroids], x: str = "x", y: str = "y") -> dict[str, float]:
    """Sum of squared nearest-centroid distances for each list, in one scan."""
    if not sets:
        return {}
    sums = _round_sums(cluster_partials(points, [(c, None) for c in sets.values()], x, y))
    return {r["set_name"]: r["sse"] for r in sums.groupBy("set_name").agg(F.sum("sse").alias("sse")).collect()}


def silhouettes(points: DataFrame, sets: dict[str, Centroids], x: str = "x", y: str = "y"
                ) -> dict[str, tuple[int, float | None]]:
    """Clusters with points and mean silhouette (squared distances) for each
    list; no silhouette for a single cluster."""
    if not sets:
        return {}
    rows: dict[str, list] = {n: [] for n in sets}
    for r in _round_sums(cluster_partials(points, [(c, None) for c in sets.values()], x, y)).collect():
        rows[r["set_name"]].append(r)
    found = {n: (len(v), None) for n, v in rows.items()}
    clusters = []
    for name, group in rows.items():
        if len(group) < 2:
            continue
        group.sort(key=lambda r: r["pos"])
        at = {p: (a, b) for p, a, b in sets[name].rows()}
        labels = Centroids.from_rows([(r["pos"], *at[r["pos"]]) for r in group], name)
        means = _result(labels, group).centroids
        n = np.array([r["n"] for r in group], dtype=np.float64)
        shift = (means.cx - labels.cx) ** 2 + (means.cy - labels.cy) ** 2
        variance = np.maximum(np.array([r["sse"] for r in group]) / n - shift, 0)
        clusters.append(ClusterSpread(labels, means, n, variance))
    if clusters:
        sums = silhouette_partials(points, clusters, x, y).groupBy("set_name")
        for r in sums.agg((F.sum("silhouettes") / F.sum("n")).alias("mean")).collect():
            found[r["set_name"]] = (found[r["set_name"]][0], r["mean"])
    return found


def kmeans_history(points: DataFrame, c: Centroids, x: str = "x", y: str = "y"
                   ) -> list[tuple[int, int | None, int | None]]:
    """``round, moved, repeats`` of a run followed to its end.

    It ends with a round that moves no point, or with one that leaves the very
    centroids an earlier round left (``repeats``): from there it would cycle.
    """
    pts = _persisted(points, x, y)
    history: list[tuple[int, int | None, int | None]] = []
    left: dict[str, int] = {}
    try:
        prev, cur = None, c
        for r in count(1):
            res = lloyd_round(pts, cur, prev)
            if not res.counts:
                return history
            repeats = left.get(res.centroids.digest()) if res.moved != 0 else None
            history.append((r, res.moved, repeats))
            if res.moved == 0 or repeats:
                return history
            if prev is not None:
                left[cur.digest()] = r - 1
            prev, cur = cur, res.centroids
    finally:
        pts.unpersist()


def daily_update(points: DataFrame, c: Centroids, store, loaded_at: str = "loaded_at",
                 x: str = "x", y: str = "y") -> DataFrame:
    """Centroids kept current from one UTC load date to the next: ``day, pos, cx,
    cy, n, total``.

    A date's points go to the nearest centroid as the date before left it; each
    centroid is then the mean of all points it was ever given. The state after
    each date is saved in ``store``; a rerun starts after the last saved date and
    reads only later points.
    """
    micros = 86_400_000_000
    store.bind(f"daily k-means from {c.digest()}")
    last = store.last_round()
    state = {p: (a, b, 0.0, 0.0, 0) for p, a, b in c.rows()}
    if last is not None:
        state = {r["pos"]: (r["cx"], r["cy"], r["sum_x"], r["sum_y"], r["total"]) for r in store.load(last).collect()}
        points = points.where(F.col(loaded_at) >= F.timestamp_micros(F.lit((last + 1) * micros)))
    number = F.floor(F.unix_micros(F.col(loaded_at)) / F.lit(micros)).cast("int")
    for day in sorted(r[0] for r in points.select(number).distinct().collect()):
        of_day = points.where((F.col(loaded_at) >= F.timestamp_micros(F.lit(day * micros)))
                              & (F.col(loaded_at) < F.timestamp_micros(F.lit((day + 1) * micros))))
        now = Centroids.from_rows([(p, v[0], v[1]) for p, v in state.items()], c.name)
        new = {r["pos"]: r for r in _round_sums(cluster_partials(of_day, [(now, None)], x, y)).collect()}
        rows = []
        for p, (cx, cy, sx, sy, total) in state.items():
            n = 0
            if p in new:
                n = new[p]["n"]
                sx, sy, total = sx + new[p]["sum_x"], sy + new[p]["sum_y"], total + n
                cx, cy = sx / total, sy / total
            state[p] = (cx, cy, sx, sy, total)
            rows.append((day, p, cx, cy, n, total, sx, sy))
        store.save(day, store.spark.createDataFrame(rows, _DAY_STATE).coalesce(1))
    return store.read_all(_DAY_STATE).select(
        F.date_from_unix_date("day").alias("day"), "pos", "cx", "cy", "n", "total")


def initial_centres(points: DataFrame, k: int, seed: int = 7, x: str = "x", y: str = "y") -> Centroids:
    """Starting centres chosen by Spark ML's distributed k-means|| search."""
    from pyspark.ml.clustering import KMeans as MLKMeans
    from pyspark.ml.feature import VectorAssembler

    # The search keeps whole parts in memory, so their size mustn't depend on how the points are stored.
    dealt, n = points.select(x, y), points.count()
    if n > _SEARCH_POINTS:
        dealt = dealt.repartition(max(points.sparkSession.sparkContext.defaultParallelism, -(-n // _SEARCH_POINTS)))
    dealt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vec = VectorAssembler(inputCols=[x, y], outputCol="features").transform(dealt)
        model = MLKMeans(k=k, seed=seed, initMode="k-means||", maxIter=20).fit(vec)
    finally:
        dealt.unpersist()
    centres = sorted({(float(v[0]), float(v[1])) for v in model.clusterCenters()})
    return Centroids.from_rows([(i, a, b) for i, (a, b) in enumerate(centres)], "learned")


def fit_kmeans(points: DataFrame, k: int = 25, seed: int = 7,
               x: str = "x", y: str = "y") -> RoundResult:
    """Fit up to k centres with no given start and return a fixed point.

    k-means|| picks the start; Lloyd rounds then run until no point changes
    its centre, so every returned centre is exactly the mean of the points
    nearest to it. Centres that end without points are left out and the others
    numbered from 0.
    """
    start = initial_centres(points, k, seed, x, y)
    res, _ = kmeans_until_converged(points, start, None, x=x, y=y)
    rows = res.centroids.rows()
    return replace(res, centroids=Centroids.from_rows([(k, a, b) for k, (_, a, b) in enumerate(rows)], "learned"),
                   counts={k: res.counts[p] for k, (p, _, _) in enumerate(rows)})
