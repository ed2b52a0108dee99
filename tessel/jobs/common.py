"""Shared steps of the text-file jobs: loading, quarantining, centroid files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.operators.clustering import BadCentroids, validate_centroids
from tessel.functions.nearest import Centroids
from tessel.session import scratch_path
from tessel.sources.text import parse_adjacency, parse_centroid_lines, parse_points, read_lines


def quarantine(parsed: DataFrame, path: str | None) -> None:
    """Write the file and line number of every invalid line to ``path``, or to
    a new ``quarantine`` folder in the shared checkpoint folder."""
    (parsed.where(~F.col("ok")).select("file_name", "line_no", F.lit("unparsable").alias("reason"))
     .write.mode("errorifexists").parquet(path or scratch_path(parsed.sparkSession, "quarantine")))


def load_points(spark: SparkSession, paths, quarantine_path: str | None) -> DataFrame:
    """Valid ``x, y`` points of the files, invalid lines set aside."""
    parsed = parse_points(read_lines(spark, paths))
    quarantine(parsed, quarantine_path)
    return parsed.where("ok").select("file_name", "line_no", "x", "y")


def load_centroid_file(spark: SparkSession, path: str) -> Centroids:
    """The centroid list of one file in line order; ``pos`` is the line rank.

    Raises ``BadCentroids`` if the file is missing, empty or holds an
    invalid line.
    """
    try:
        lines = read_lines(spark, path)
        rows = parse_centroid_lines(lines).collect()
    except Exception as e:
        if type(e).__name__ in ("AnalysisException", "FileNotFoundError"):
            raise BadCentroids(f"centroid file {path} cannot be read: {e}") from e
        raise
    bad = [r["line_no"] for r in rows if not r["ok"]]
    if bad:
        raise BadCentroids(f"centroid file {path} has invalid lines {sorted(bad)[:10]}")
    return validate_centroids([(r["pos"], r["cx"], r["cy"]) for r in rows], path)


def load_adjacency(spark: SparkSession, paths, quarantine_path: str | None) -> DataFrame:
    """Valid adjacency lines ``file_name, line_no, vertex_id, neighbors``."""
    parsed = parse_adjacency(read_lines(spark, paths))
    quarantine(parsed, quarantine_path)
    return parsed.where("ok").select("file_name", "line_no", "vertex_id", "neighbors")
