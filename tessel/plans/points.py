"""Point-table hygiene queries over the ``points`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessel.operators import points as P
from tessel.session import scratch_path
from tessel.sources.tables import load_table


def dedupe_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per point_id, its first arrival; written to ``out_dir`` as
    Parquet (a new folder under the checkpoint root by default) and
    returned read back."""
    out = out_dir or scratch_path(spark, "points-deduped")
    P.dedupe_points(load_table(spark, tables_dir, "points")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def point_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch counts of rows, ids, repeats, bad coordinates and late rows."""
    return P.quality_report(load_table(spark, tables_dir, "points"))


def approx_batch_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch: rows and an estimated distinct id count."""
    return P.approx_batch_ids(load_table(spark, tables_dir, "points"))
