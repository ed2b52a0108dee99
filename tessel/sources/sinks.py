"""Text renderings of results and writers for them.

Writers never replace an existing folder: a job's output folder must not
exist yet, as with any Spark write in ``errorifexists`` mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.functions.format import csv_line, double_text, long_text

CENTROID_STYLES = ("plain", "tuple")
PARTITION_STYLES = ("tab", "tuple")


def centroid_lines(centroids: DataFrame, style: str = "plain", x: str = "cx", y: str = "cy") -> DataFrame:
    """One line per centroid: ``x,y`` (plain) or ``(x,y)`` (tuple)."""
    body = F.concat(double_text(F.col(x)), F.lit(","), double_text(F.col(y)))
    if style == "plain":
        line = body
    elif style == "tuple":
        line = F.concat(F.lit("("), body, F.lit(")"))
    else:
        raise ValueError(f"unknown style {style!r}")
    return centroids.select("*", line.alias("line"))


def partition_size_lines(sizes: DataFrame, style: str = "tab") -> DataFrame:
    """One line per seed: ``seed<TAB>n`` (tab) or ``(seed,n)`` (tuple)."""
    s, n = long_text(F.col("seed")), long_text(F.col("n"))
    if style == "tab":
        line = F.concat(s, F.lit("\t"), n)
    elif style == "tuple":
        line = F.concat(F.lit("("), s, F.lit(","), n, F.lit(")"))
    else:
        raise ValueError(f"unknown style {style!r}")
    return sizes.select("*", line.alias("line"))


def matrix_lines(cells: DataFrame) -> DataFrame:
    """``i,j,v`` lines; a null field is left empty."""
    return cells.select(csv_line(long_text(F.col("i")), long_text(F.col("j")),
                                 double_text(F.col("v"))).alias("line"))


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)
