"""Nearest-centroid search.

The search is map-only: every task gets the (small) centroid
list and labels its own rows, so no shuffle and no point-by-centroid join is
ever planned. Two interchangeable forms exist:

* ``method="arrow"`` (default): a vectorised NumPy kernel run through
  ``mapInArrow`` on Arrow record batches. Work per block is bounded by
  ``rows x centroids <= _BLOCK_CELLS`` and centroids are scanned in chunks,
  so memory per task stays flat whatever k is.
* ``method="sql"``: a pure Catalyst expression (``array_min`` over one
  ``struct(dist, pos)`` per centroid). Slower for large k, but it needs no
  Python workers.

Distances are ``sqrt((x-cx)^2 + (y-cy)^2)`` in IEEE double arithmetic in
both forms, compared after the square root; equal distances go to the
lowest ``pos``.
"""

from __future__ import annotations

import hashlib
import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# The batch kernels below run in Python workers. Shipping this module by value
# with each task means executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest rows x centroids matrix evaluated at once inside a task; half a
# megabyte stays in a core's cache.
_BLOCK_CELLS = 1 << 16
# Centroids compared per chunk when k is large.
_CHUNK = 4096
# Points packed into one block. Small blocks lie near fewer centroids, large ones
# take fewer steps.
_BLOCK_POINTS = 512
# Points that a task sorts together before it packs them.
_SORTED_POINTS = 1 << 20


@dataclass(frozen=True)
class Centroids:
    """An ordered centroid list: ids (``pos``) ascending, coordinates finite."""

    pos: np.ndarray
    cx: np.ndarray
    cy: np.ndarray
    name: str = ""

    @staticmethod
    def from_rows(rows, name: str = "") -> "Centroids":
        """Build from (pos, cx, cy) tuples in any order."""
        rows = sorted((int(p), float(a), float(b)) for p, a, b in rows)
        pos = np.array([r[0] for r in rows], dtype=np.int32)
        cx = np.array([r[1] for r in rows], dtype=np.float64)
        cy = np.array([r[2] for r in rows], dtype=np.float64)
        return Centroids(pos, cx, cy, name)

    def __len__(self) -> int:
        return len(self.pos)

    def digest(self) -> str:
        """A hash of the ids and exact coordinates."""
        return hashlib.sha256(self.pos.tobytes() + self.cx.tobytes() + self.cy.tobytes()).hexdigest()

    def rows(self) -> list[tuple[int, float, float]]:
        return [(int(p), float(a), float(b)) for p, a, b in zip(self.pos, self.cx, self.cy)]


@dataclass(frozen=True)
class NearestSpec:
    """Which columns to add for one centroid list.

    ``pos`` is the nearest centroid's id; ``dist`` its distance; ``d2`` the
    squared distance before the root; ``pos2``/``dist2`` the second nearest
    (null when the list has one centroid).
    """

    centroids: Centroids
    pos: str = "pos"
    dist: str | None = None
    d2: str | None = None
    pos2: str | None = None
    dist2: str | None = None


def _top(xs: np.ndarray, ys: np.ndarray, c: Centroids, want_second: bool):
    """Nearest (and optionally second nearest) centroid index per row."""
    n = len(xs)
    k = len(c)
    best_d = np.full(n, np.inf)
    best_i = np.zeros(n, dtype=np.int64)
    sec_d = np.full(n, np.inf)
    sec_i = np.full(n, -1, dtype=np.int64)
    for lo in range(0, k, _CHUNK):
        hi = min(k, lo + _CHUNK)
        dx = xs[:, None] - c.cx[None, lo:hi]
        dy = ys[:, None] - c.cy[None, lo:hi]
        d = np.sqrt(dx * dx + dy * dy)
        i1 = np.argmin(d, axis=1)
        d1 = d[np.arange(n), i1]
        if want_second:
            if hi - lo > 1:
                d_masked = d.copy()
                d_masked[np.arange(n), i1] = np.inf
                i2 = np.argmin(d_masked, axis=1)
                # All others infinitely far: the lowest of them, never the first again.
                i2 = np.where(i2 == i1, (i1 == 0).astype(np.int64), i2)
                d2 = d[np.arange(n), i2]
                has2 = np.ones(n, dtype=bool)
            else:
                i2 = np.zeros(n, dtype=np.int64)
                d2 = np.full(n, np.inf)
                has2 = np.zeros(n, dtype=bool)
            # Merge four candidates (two running, two from the chunk) ordered
            # by distance then centroid index; running ones have lower index.
            cand_d = np.stack([best_d, sec_d, d1, np.where(has2, d2, np.inf)], axis=1)
            cand_i = np.stack([best_i, sec_i, i1 + lo, np.where(has2, i2 + lo, -1)], axis=1)
            valid = np.stack([np.arange(n) >= 0 if lo else np.zeros(n, dtype=bool),
                              sec_i >= 0, np.ones(n, dtype=bool), has2], axis=1)
            big = np.iinfo(np.int64).max
            key_i = np.where(valid, cand_i, big)
            key_d = np.where(valid, cand_d, np.inf)
            order = np.lexsort((key_i, key_d), axis=1)
            rows = np.arange(n)[:, None]
            sd = key_d[rows, order]
            si = key_i[rows, order]
            best_d, best_i = sd[:, 0], si[:, 0]
            sec_ok = si[:, 1] != big
            sec_d = np.where(sec_ok, sd[:, 1], np.inf)
            sec_i = np.where(sec_ok, si[:, 1], -1)
        else:
            better = d1 < best_d if lo else np.ones(n, dtype=bool)
            best_d = np.where(better, d1, best_d)
            best_i = np.where(better, i1 + lo, best_i)
    return best_i, best_d, sec_i, sec_d


def _kernel_columns(xs, ys, spec: NearestSpec):
    """Arrow arrays for one spec over one block of rows."""
    c = spec.centroids
    want_second = spec.pos2 is not None or spec.dist2 is not None
    i1, d1, i2, d2 = _top(xs, ys, c, want_second)
    out = [pa.array(c.pos[i1].astype(np.int32), type=pa.int32())]
    if spec.dist:
        out.append(pa.array(d1, type=pa.float64()))
    if spec.d2:
        dx = xs - c.cx[i1]
        dy = ys - c.cy[i1]
        out.append(pa.array(dx * dx + dy * dy, type=pa.float64()))
    if want_second:
        missing = i2 < 0
        safe = np.where(missing, 0, i2)
        if spec.pos2:
            out.append(pa.array(c.pos[safe].astype(np.int32), type=pa.int32(), mask=missing))
        if spec.dist2:
            out.append(pa.array(d2, type=pa.float64(), mask=missing))
    return out


def _spec_fields(spec: NearestSpec) -> list[StructField]:
    fields = [StructField(spec.pos, IntegerType(), False)]
    if spec.dist:
        fields.append(StructField(spec.dist, DoubleType(), False))
    if spec.d2:
        fields.append(StructField(spec.d2, DoubleType(), False))
    if spec.pos2:
        fields.append(StructField(spec.pos2, IntegerType(), True))
    if spec.dist2:
        fields.append(StructField(spec.dist2, DoubleType(), True))
    return fields


def _blocks(batch: pa.RecordBatch, k: int):
    rows = max(1, _BLOCK_CELLS // max(1, min(k, _CHUNK)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def nearest_columns(df: DataFrame, specs: list[NearestSpec], x: str = "x", y: str = "y",
                    method: str = "arrow") -> DataFrame:
    """Add nearest-centroid columns for each spec; rows pass through as is.

    ``x`` and ``y`` must be finite (filter first); every spec's list must be
    non-empty.
    """
    for s in specs:
        if len(s.centroids) == 0:
            raise ValueError("empty centroid list")
    if method == "sql":
        return _nearest_columns_sql(df, specs, x, y)
    if method != "arrow":
        raise ValueError(f"unknown method {method!r}")
    out_schema = StructType(df.schema.fields + [f for s in specs for f in _spec_fields(s)])
    names = list(df.columns)
    xi, yi = names.index(x), names.index(y)
    kmax = max(len(s.centroids) for s in specs)

    def run(batches):
        for batch in batches:
            for block in _blocks(batch, kmax):
                xs = block.column(xi).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
                ys = block.column(yi).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
                cols = list(block.columns)
                for s in specs:
                    cols.extend(_kernel_columns(xs, ys, s))
                yield pa.RecordBatch.from_arrays(cols, names=out_schema.fieldNames())

    return df.mapInArrow(run, out_schema)


def _coordinates(block: pa.RecordBatch):
    return (c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in block.columns)


_PARTIALS = "set_name string, pos int, sum_x double, sum_y double, n bigint, moved bigint, sse double"


def _partial_rows(lists, totals):
    """A task's sums, one row for each centroid that got points."""
    for (c, _), total in zip(lists, totals):
        hit = total[2] > 0
        sx, sy, n, moved, sse = total[:, hit]
        yield pa.RecordBatch.from_arrays(
            [pa.array([c.name] * len(n), pa.string()), pa.array(c.pos[hit]), pa.array(sx), pa.array(sy),
             pa.array(n.astype(np.int64)), pa.array(moved.astype(np.int64)), pa.array(sse)],
            names=["set_name", "pos", "sum_x", "sum_y", "n", "moved", "sse"])


def cluster_partials(points: DataFrame, lists: list[tuple[Centroids, Centroids | None]],
                     x: str = "x", y: str = "y") -> DataFrame:
    """Sums over each task's points per centroid list and nearest centroid:
    ``set_name, pos, sum_x, sum_y, n, moved, sse``.

    All lists share one scan. Points are added up as they are labelled, so a
    task returns at most one row per centroid, whatever it read. ``moved``
    counts points with another label under the second list of a pair, if any;
    ``sse`` adds up squared distances to the nearest centroid.
    """
    largest = max(len(c) for pair in lists for c in pair if c is not None)

    def run(batches):
        totals = [np.zeros((5, len(c))) for c, _ in lists]
        for batch in batches:
            for block in _blocks(batch, largest):
                xs, ys = _coordinates(block)
                for (c, before), total in zip(lists, totals):
                    i = _top(xs, ys, c, False)[0]
                    dx, dy = xs - c.cx[i], ys - c.cy[i]
                    moved = np.zeros(len(xs)) if before is None else (
                        before.pos[_top(xs, ys, before, False)[0]] != c.pos[i])
                    for row, values in zip(total, (xs, ys, np.ones(len(xs)), moved, dx * dx + dy * dy)):
                        row += np.bincount(i, values, len(c))
        yield from _partial_rows(lists, totals)

    return points.select(x, y).mapInArrow(run, _PARTIALS)


def point_blocks(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """The points packed into blocks of near neighbours, for work that scans them
    many times.

    A row holds the coordinates of up to ``_BLOCK_POINTS`` points, the box around
    them, their number ``n``, their sums and ``spread``, the sum of their squared
    distances from their mean. Tasks pack their own points, so nothing is shuffled.
    """
    names = ["xs", "ys", "left", "right", "low", "high", "n", "sum_x", "sum_y", "spread"]

    def packed(xs, ys):
        # As many strips as make the blocks about as wide as high, whatever the shape of the whole.
        wide, high = (np.subtract(*np.percentile(v, [90, 10])) for v in (xs, ys))
        blocks_in_all = -(-len(xs) // _BLOCK_POINTS)
        strips = min(blocks_in_all, max(1, round(math.sqrt(blocks_in_all * min(wide / high, blocks_in_all))))) if high > 0 else blocks_in_all
        strip = _BLOCK_POINTS * -(-blocks_in_all // strips)
        by_x = np.argsort(xs, kind="stable")
        blocks = []
        for start in range(0, len(xs), strip):
            column = by_x[start:start + strip]
            column = column[np.argsort(ys[column], kind="stable")]
            for first in range(0, len(column), _BLOCK_POINTS):
                at = column[first:first + _BLOCK_POINTS]
                bx, by, n = xs[at], ys[at], float(len(at))
                # Added up one by one as in block_partials, so that both give the same bits.
                sx, sy = (np.bincount(np.zeros(len(at), dtype=np.int64), v)[0] for v in (bx, by))
                spread = ((bx - sx / n) ** 2 + (by - sy / n) ** 2).sum()
                blocks.append((bx.tobytes(), by.tobytes(), bx.min(), bx.max(), by.min(), by.max(), n, sx, sy, spread))
        kinds = [pa.binary()] * 2 + [pa.float64()] * 8
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*blocks), kinds)], names=names)

    def run(batches):
        waiting, n = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(tuple(_coordinates(batch)))
                n += batch.num_rows
            if n >= _SORTED_POINTS:
                yield packed(*map(np.concatenate, zip(*waiting)))
                waiting, n = [], 0
        if n:
            yield packed(*map(np.concatenate, zip(*waiting)))

    schema = ", ".join(f"{name} {'binary' if name in ('xs', 'ys') else 'double'}" for name in names)
    return points.select(x, y).mapInArrow(run, schema)


def _candidates(c: Centroids, left, right, low, high) -> np.ndarray:
    """Which centroids may be nearest to a point in each box, one row per box.

    Distances to the sides are rounded as those to the points are, and rounding
    keeps their order, so the true nearest centroid is always among them.
    """
    def reach(start, end, at):
        a, b = start[:, None] - at, end[:, None] - at
        return np.where((a <= 0) & (b >= 0), 0, np.minimum(np.abs(a), np.abs(b))), np.maximum(np.abs(a), np.abs(b))

    (near_x, far_x), (near_y, far_y) = reach(left, right, c.cx), reach(low, high, c.cy)
    farthest = np.sqrt(far_x * far_x + far_y * far_y).min(axis=1)
    return np.sqrt(near_x * near_x + near_y * near_y) <= farthest[:, None]


def _nearest_of(xs: np.ndarray, ys: np.ndarray, c: Centroids, among: np.ndarray) -> np.ndarray:
    """Nearest centroid index per point, looking only at those marked in ``among``."""
    at = np.flatnonzero(among)
    if len(at) == 1:
        return np.full(len(xs), at[0])
    return at[_top(xs, ys, Centroids(c.pos[at], c.cx[at], c.cy[at]), False)[0]]


def _block_sums(batch: pa.RecordBatch, c: Centroids, before: Centroids | None) -> np.ndarray:
    """``sum_x, sum_y, n, moved, sse`` per centroid over a batch of blocks."""
    *box, n, sx, sy, spread = (v.to_numpy(zero_copy_only=False) for v in batch.columns[2:])
    near = _candidates(c, *box)
    only, whole = near.argmax(axis=1), near.sum(axis=1) == 1
    moved = np.zeros(len(n))
    if before is not None:
        near_before = _candidates(before, *box)
        whole &= near_before.sum(axis=1) == 1
        moved = n * (before.pos[near_before.argmax(axis=1)] != c.pos[only])
    sse = spread + n * ((sx / n - c.cx[only]) ** 2 + (sy / n - c.cy[only]) ** 2)
    blocks, labels = [np.flatnonzero(whole)], [only[whole]]
    values = [np.stack([sx, sy, n, moved, sse])[:, whole]]
    for b in np.flatnonzero(~whole):
        xs, ys = (np.frombuffer(batch.column(k)[b].as_buffer()) for k in (0, 1))
        i = _nearest_of(xs, ys, c, near[b])
        dx, dy = xs - c.cx[i], ys - c.cy[i]
        other = np.zeros(len(xs)) if before is None else before.pos[_nearest_of(xs, ys, before, near_before[b])] != c.pos[i]
        sums = np.stack([np.bincount(i, v) for v in (xs, ys, np.ones(len(xs)), other, dx * dx + dy * dy)])
        hit = np.flatnonzero(sums[2])
        blocks.append(np.full(len(hit), b))
        labels.append(hit)
        values.append(sums[:, hit])
    # In the order of the blocks, so that equal labels give equal bits in every round.
    order = np.argsort(np.concatenate(blocks), kind="stable")
    at = np.concatenate(labels)[order]
    return np.stack([np.bincount(at, v, len(c)) for v in np.concatenate(values, axis=1)[:, order]])


def block_partials(blocks: DataFrame, lists: list[tuple[Centroids, Centroids | None]]) -> DataFrame:
    """``cluster_partials`` over ``point_blocks``, with the same labels.

    Points of a block that lies near one centroid alone are not looked at: the
    block's own sums are added. In other blocks only the centroids nearby are
    compared.
    """
    largest = max(len(c) for pair in lists for c in pair if c is not None)
    step = max(1, _BLOCK_CELLS // largest)

    def run(batches):
        totals = [np.zeros((5, len(c))) for c, _ in lists]
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                for (c, before), total in zip(lists, totals):
                    total += _block_sums(batch.slice(start, step), c, before)
        yield from _partial_rows(lists, totals)

    return blocks.mapInArrow(run, _PARTIALS)


@dataclass(frozen=True)
class ClusterSpread:
    """Clusters around ``means`` of the points labelled by ``labels`` (same
    ids): their sizes and mean squared distance from their mean."""

    labels: Centroids
    means: Centroids
    n: np.ndarray
    variance: np.ndarray


def silhouette_partials(points: DataFrame, clusters: list[ClusterSpread],
                        x: str = "x", y: str = "y") -> DataFrame:
    """Per task and cluster list: ``set_name``, the sum of its points'
    silhouettes and their number ``n``.

    The mean squared distance from a point to a cluster is its squared distance
    from the cluster's mean plus the cluster's variance, so no pair of points is
    ever formed. Every list needs two clusters or more.
    """
    def run(batches):
        totals = np.zeros((len(clusters), 2))
        for batch in batches:
            for t, s in zip(totals, clusters):
                step = max(1, _BLOCK_CELLS // len(s.n))
                for start in range(0, batch.num_rows, step):
                    xs, ys = _coordinates(batch.slice(start, step))
                    rows = np.arange(len(xs))
                    i = _top(xs, ys, s.labels, False)[0]
                    d = ((xs[:, None] - s.means.cx) ** 2 + (ys[:, None] - s.means.cy) ** 2) + s.variance
                    a = d[rows, i] * s.n[i] / np.maximum(s.n[i] - 1, 1)
                    d[rows, i] = np.inf
                    b = d.min(axis=1)
                    top = np.maximum(a, b)
                    t += (np.where((s.n[i] > 1) & (top > 0), (b - a) / np.where(top > 0, top, 1), 0).sum(), len(xs))
        yield pa.RecordBatch.from_arrays(
            [pa.array([s.labels.name for s in clusters], pa.string()), pa.array(totals[:, 0]),
             pa.array(totals[:, 1].astype(np.int64))], names=["set_name", "silhouettes", "n"])

    return points.select(x, y).mapInArrow(run, "set_name string, silhouettes double, n bigint")


def distance_expr(x: Column, y: Column, cx: float, cy: float) -> Column:
    """``sqrt((x-cx)^2 + (y-cy)^2)`` as a Catalyst expression."""
    dx = x - F.lit(float(cx))
    dy = y - F.lit(float(cy))
    return F.sqrt(dx * dx + dy * dy)


def nearest_struct_expr(c: Centroids, x: Column, y: Column) -> Column:
    """``struct(d, pos)`` of the nearest centroid; ties to the lowest pos."""
    return F.array_min(F.array(*[
        F.struct(distance_expr(x, y, cx, cy).alias("d"), F.lit(int(p)).alias("pos"))
        for p, cx, cy in c.rows()]))


def _nearest_columns_sql(df: DataFrame, specs: list[NearestSpec], x: str, y: str) -> DataFrame:
    out = df
    for i, s in enumerate(specs):
        tmp = f"__nearest_{i}"
        out = out.withColumn(tmp, nearest_struct_expr(s.centroids, F.col(x), F.col(y)))
        cols = [F.col(f"{tmp}.pos").cast("int").alias(s.pos)]
        if s.dist:
            cols.append(F.col(f"{tmp}.d").alias(s.dist))
        if s.d2:
            cx = _lookup(s.centroids, F.col(f"{tmp}.pos"), "cx")
            cy = _lookup(s.centroids, F.col(f"{tmp}.pos"), "cy")
            dx, dy = F.col(x) - cx, F.col(y) - cy
            cols.append((dx * dx + dy * dy).alias(s.d2))
        if s.pos2 or s.dist2:
            raise ValueError("second-nearest search needs method='arrow'")
        out = out.select("*", *cols).drop(tmp)
    return out


def _lookup(c: Centroids, pos: Column, coord: str) -> Column:
    values = c.cx if coord == "cx" else c.cy
    m = F.create_map(*[v for p, val in zip(c.pos, values) for v in (F.lit(int(p)), F.lit(float(val)))])
    return m[pos]
