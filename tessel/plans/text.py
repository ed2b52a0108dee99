"""Parsing and rendering queries over text lines stored as a table.

The ``raw_lines`` table holds delivered text files one row per line
(``file_name, line_no, line``), the same shape ``sources.text.read_lines``
produces from files, so the same parsers serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.sources import text as T
from tessel.sources.sinks import CENTROID_STYLES, centroid_lines, write_lines
from tessel.session import scratch_path
from tessel.sources.tables import load_table


def _lines(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    return (load_table(spark, tables_dir, "raw_lines")
            .where(F.col("file_name").startswith(prefix))
            .select("file_name", "line_no", "line"))


def split_and_write(parsed: DataFrame, out_dir: str, valid_cols: list[str]) -> DataFrame:
    """Write valid lines to ``out_dir/valid`` and the file and line number of
    invalid ones to ``out_dir/quarantine``; return all lines read back."""
    base = out_dir.rstrip("/")
    parsed = parsed.cache()
    try:
        parsed.where("ok").select(*valid_cols).write.mode("errorifexists").parquet(f"{base}/valid")
        (parsed.where(~F.col("ok")).select("file_name", "line_no")
         .write.mode("errorifexists").parquet(f"{base}/quarantine"))
    finally:
        parsed.unpersist()
    spark = parsed.sparkSession
    valid = spark.read.parquet(f"{base}/valid").withColumn("ok", F.lit(True))
    bad = spark.read.parquet(f"{base}/quarantine").withColumn("ok", F.lit(False))
    return valid.unionByName(bad, allowMissingColumns=True).select(*valid_cols, "ok")


def read_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point lines under ``points/`` parsed with the ``x,y`` schema; valid
    points and quarantined lines are written under ``out_dir`` (a new folder
    under the checkpoint root by default) and read back."""
    parsed = T.parse_points(_lines(spark, tables_dir, "points/"))
    out = out_dir or scratch_path(spark, "points-parsed")
    return split_and_write(parsed, out, ["file_name", "line_no", "x", "y"])


def read_centroids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Centroid files under ``centroids/`` in file order. Files with an invalid
    line can't serve as a centroid list; they are reported in ``out_dir/unusable``
    (a new folder under the checkpoint root by default)."""
    parsed = T.parse_centroid_lines(_lines(spark, tables_dir, "centroids/"))
    out = out_dir or scratch_path(spark, "centroids-parsed")
    T.centroid_file_problems(parsed).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/unusable")
    return parsed


def unusable_centroid_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid files that hold an invalid line."""
    return T.centroid_file_problems(T.parse_centroid_lines(_lines(spark, tables_dir, "centroids/")))


def read_adjacency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph lines under ``graph/`` parsed as ragged id lists; valid lines
    and quarantined lines are written under ``out_dir`` (a new folder under
    the checkpoint root by default) and read back."""
    parsed = T.parse_adjacency(_lines(spark, tables_dir, "graph/"))
    out = out_dir or scratch_path(spark, "graph-parsed")
    return split_and_write(parsed, out, ["file_name", "line_no", "vertex_id", "neighbors"])


def read_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix lines under ``matrix/M-`` and ``matrix/N-`` loaded permissively."""
    lines = (load_table(spark, tables_dir, "raw_lines")
             .where(F.col("file_name").startswith("matrix/M-")
                    | F.col("file_name").startswith("matrix/N-"))
             .select("file_name", "line_no", "line"))
    return T.parse_matrix(lines, F.regexp_extract("file_name", "^matrix/([MN])-", 1))


def write_centroids(spark: SparkSession, tables_dir: str, set_name: str = "grid_10x10",
                    out_dir: str | None = None) -> DataFrame:
    """The set's centroids as ``x,y`` and ``(x,y)`` lines, each style written
    to its own folder under ``out_dir`` (a new folder under the checkpoint
    root by default)."""
    out_dir = out_dir or scratch_path(spark, "centroid-lines")
    cs = (load_table(spark, tables_dir, "centroid_sets")
          .where((F.col("set_name") == set_name) & F.col("cx").isNotNull() & F.col("cy").isNotNull())
          .select("pos", "cx", "cy"))
    frames = []
    for style in CENTROID_STYLES:
        lines = centroid_lines(cs, style)
        write_lines(lines, f"{out_dir.rstrip('/')}/{style}")
        frames.append(lines.select(F.lit(style).alias("style"), "pos", "line"))
    return frames[0].unionByName(frames[1])
