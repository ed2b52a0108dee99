"""Point-table hygiene: de-duplication and load-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.functions.parse import is_finite


def first_arrival_key(*cols: str) -> list:
    """Struct fields ordering rows by the given columns, nulls last (NaN
    already sorts above every number)."""
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return out


def dedupe_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id``: its earliest-loaded row (ties: lowest
    observed_at, batch_id, x, y) and ``copies``, the rows it had.

    A min over a struct key is a partial aggregate, so repeated ids collapse
    map-side before the shuffle.
    """
    key = F.struct(*first_arrival_key("loaded_at", "observed_at", "batch_id", "x", "y"))
    best = (points.groupBy("point_id")
            .agg(F.min(key).alias("k"), F.count(F.lit(1)).alias("copies")))
    return best.select("point_id", F.col("k.batch_id").alias("batch_id"), F.col("k.x").alias("x"),
                       F.col("k.y").alias("y"), F.col("k.observed_at").alias("observed_at"),
                       F.col("k.loaded_at").alias("loaded_at"), "copies")


def quality_report(points: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per load batch: rows, distinct ids, repeats, missing and non-finite
    coordinates, late arrivals (all exact).

    The distinct count is planned as a two-level aggregate keyed by
    ``(batch_id, point_id)``, so a batch holding a large share of the rows
    is spread over many tasks.
    """
    null_c = F.col("x").isNull() | F.col("y").isNull()
    nonfinite = ~null_c & ~(is_finite(F.col("x")) & is_finite(F.col("y")))
    late = (F.col("loaded_at").cast("double") - F.col("observed_at").cast("double")) > late_after_seconds
    return (points.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("point_id").alias("ids"),
                 F.count(F.when(null_c, 1)).alias("null_coord"),
                 F.count(F.when(nonfinite, 1)).alias("nonfinite"),
                 F.count(F.when(late, 1)).alias("late"))
            .select("batch_id", "rows", "ids", (F.col("rows") - F.col("ids")).alias("repeats"),
                    "null_coord", "nonfinite", "late"))


def approx_batch_ids(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load batch: exact rows and an HLL++ estimate of distinct ids."""
    return (points.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("point_id", rsd).alias("ids_est")))
