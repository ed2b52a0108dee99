"""Sparse matrix products over coordinate triples ``i, j, v``.

The product joins M's column index with N's row index, multiplies, and sums
per output cell. Catalyst plans it as one join followed by a partial sum in
the same stage, so the shuffle after the join carries at most one row per
cell per task.

Null handling follows SQL: a null join index never matches, a null value
makes its product null, ``sum`` skips nulls (a cell with only null products
is null), and a cell that sums to zero is kept.

Joins on the inner index go through ``skew.balanced_join``: an index that
yields a large share of all pairs is dealt out over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators.skew import balanced_join


def split_matrices(entries: DataFrame, left: str = "M", right: str = "N") -> tuple[DataFrame, DataFrame]:
    """The two factors of a ``matrix, i, j, v`` table."""
    m = entries.where(F.col("matrix") == left).select("i", "j", "v")
    n = entries.where(F.col("matrix") == right).select("i", "j", "v")
    return m, n


def join_inner_dimension(m: DataFrame, n: DataFrame) -> DataFrame:
    """Every pair of an M and an N entry with ``M.j = N.i``:
    ``i, k, j, mv, nv``."""
    a = m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("mv"))
    b = n.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("nv"))
    return balanced_join(a, b, "k").select("i", "k", "j", "mv", "nv")


def partial_products(joined: DataFrame) -> DataFrame:
    """``i, j, p = mv * nv`` for each joined pair."""
    return joined.select("i", "j", (F.col("mv") * F.col("nv")).alias("p"))


def sum_cells(products: DataFrame) -> DataFrame:
    """One ``i, j, v`` row per output cell, the sum of its products."""
    return products.groupBy("i", "j").agg(F.sum("p").alias("v"))


def multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """Sparse product ``M x N`` as ``i, j, v``."""
    return sum_cells(partial_products(join_inner_dimension(m, n)))


def combine_repeated_entries(entries: DataFrame) -> DataFrame:
    """Canonical form: one row per ``matrix, i, j`` with the summed value
    and the number of rows that held it."""
    return (entries.where(F.col("i").isNotNull() & F.col("j").isNotNull())
            .groupBy("matrix", "i", "j")
            .agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("entries")))


def column_similarities(entries: DataFrame) -> DataFrame:
    """Cosine similarity of every two columns ``j1 < j2`` of a matrix that share
    a row, and the number of rows they share.

    Repeated coordinates are added up first; cells that come to zero and rows
    with a null are left out.
    """
    cells = (entries.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())
             .groupBy("matrix", "i", "j").agg(F.sum("v").alias("v")).where(F.col("v") != 0))
    lengths = cells.groupBy("matrix", "j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    # Values are scaled to unit columns before the join, so a pair's products just add up.
    unit = (cells.join(lengths, ["matrix", "j"])
            .select(F.struct("matrix", "i").alias("row"), "j", (F.col("v") / F.col("length")).alias("u")))
    pairs = balanced_join(unit.select("row", F.col("j").alias("j1"), F.col("u").alias("u1")),
                          unit.select("row", F.col("j").alias("j2"), F.col("u").alias("u2")), "row")
    return (pairs.where(F.col("j1") < F.col("j2")).groupBy(F.col("row.matrix").alias("matrix"), "j1", "j2")
            .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("u1") * F.col("u2")).alias("similarity")))


def matrix_stats(entries: DataFrame) -> DataFrame:
    """Per-matrix counts of entries, nulls, zeros, coordinates and ranges."""
    both = F.col("i").isNotNull() & F.col("j").isNotNull()
    base = entries.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("i").isNull(), 1)).alias("null_i"),
        F.count(F.when(F.col("j").isNull(), 1)).alias("null_j"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_v"),
        F.count(F.when(F.col("v") == 0, 1)).alias("zeros"),
        F.count(F.when(both, 1)).alias("with_ij"),
        F.min("i").alias("min_i"), F.max("i").alias("max_i"),
        F.min("j").alias("min_j"), F.max("j").alias("max_j"))
    coords = (entries.where(both).select("matrix", "i", "j").distinct()
              .groupBy("matrix").agg(F.count(F.lit(1)).alias("coords")))
    j = base.join(coords, "matrix", "left")
    c = F.coalesce("coords", F.lit(0)).cast("bigint")
    return j.select("matrix", "entries", "null_i", "null_j", "null_v", "zeros",
                    c.alias("coords"), (F.col("with_ij") - c).alias("repeated"),
                    "min_i", "max_i", "min_j", "max_j")


def inner_index_skew(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per inner index k: M entries in column k, N entries in row k and the
    number of products they yield."""
    a = m.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("k")).agg(
        F.count(F.lit(1)).alias("m_entries"))
    b = n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k")).agg(
        F.count(F.lit(1)).alias("n_entries"))
    j = a.join(b, "k", "full_outer")
    me = F.coalesce("m_entries", F.lit(0)).cast("bigint")
    ne = F.coalesce("n_entries", F.lit(0)).cast("bigint")
    return j.select("k", me.alias("m_entries"), ne.alias("n_entries"), (me * ne).alias("pairs"))


def product_pairs(m: DataFrame, n: DataFrame) -> DataFrame:
    """One row: the number of joined (M row, N row) pairs, from per-index
    counts without forming the pairs."""
    return inner_index_skew(m, n).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"))


def multiply_output_size(m: DataFrame, n: DataFrame) -> DataFrame:
    """One row: joined pairs and distinct output cells (exact).

    Pairs come from per-index counts; cells from distinct (row, column)
    pairs of the de-duplicated factors, so repeated coordinates never
    multiply the join.
    """
    a = m.where(F.col("j").isNotNull()).select("i", F.col("j").alias("k")).distinct()
    b = n.where(F.col("i").isNotNull()).select(F.col("i").alias("k"), "j").distinct()
    cells = balanced_join(a, b, "k").select("i", "j").distinct().agg(F.count(F.lit(1)).alias("cells"))
    one = F.lit(1).alias("_one")
    return (product_pairs(m, n).select("*", one).join(cells.select("*", one), "_one")
            .select("pairs", "cells"))


def approx_product_cells(m: DataFrame, n: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: exact pairs and an estimate of distinct output cells.

    Each row k of N is summarised by an HLL sketch of its column indices;
    each output row i unions the sketches of the inner indices it touches and
    estimates its distinct columns. Only distinct (i, k) pairs of M travel
    to the join, never the full product.
    """
    sk = (n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k"))
          .agg(F.hll_sketch_agg(F.coalesce(F.col("j"), F.lit(-(1 << 62))), lg_k).alias("sk")))
    a = m.where(F.col("j").isNotNull()).select(F.col("i"), F.col("j").alias("k")).distinct()
    per_row = (balanced_join(a, sk, "k").groupBy("i")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("c")))
    est = per_row.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cells_est"))
    one = F.lit(1).alias("_one")
    return (product_pairs(m, n).select("*", one).join(est.select("*", one), "_one")
            .select("pairs", "cells_est"))
