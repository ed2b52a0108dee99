"""Sparse matrix product of two ``i,j,v`` text files.

Both files are loaded permissively with the ``i,j,v`` schema (an unparsable
field is null, extra fields are ignored), multiplied, and the product is
written as ``i,j,v`` lines.

    spark-submit -m tessel.jobs.multiply M N OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tessel.operators.matrix import multiply
from tessel.sources.sinks import matrix_lines, write_lines
from tessel.sources.text import parse_matrix, read_lines


def run(spark: SparkSession, m_path, n_path, out_dir: str) -> DataFrame:
    """Write ``M x N`` to ``out_dir``; return ``i, j, v``."""
    m = parse_matrix(read_lines(spark, m_path), "M").select("i", "j", "v")
    n = parse_matrix(read_lines(spark, n_path), "N").select("i", "j", "v")
    cells = multiply(m, n).cache()
    write_lines(matrix_lines(cells), out_dir)
    return cells


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("m")
    ap.add_argument("n")
    ap.add_argument("out")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("multiply").getOrCreate()
    run(spark, a.m, a.n, a.out)


if __name__ == "__main__":
    main()
