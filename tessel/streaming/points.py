"""Streaming point pipelines.

Sources are Parquet or text file streams (a folder or a glob pattern); new
files become new micro-batches. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* outputs of ``foreachBatch`` go through a ``RoundStore`` keyed by the batch
  id, so a batch replayed after a failure is written at most once;
* aggregations keep their running state in Spark's state store;
* the labelled-points job uses the exactly-once Parquet file sink.

``trigger`` defaults to ``availableNow`` (process what has arrived, then
stop); pass e.g. ``{"processingTime": "1 minute"}`` and ``wait=False`` to
run continuously.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tessel.functions.nearest import Centroids, NearestSpec, nearest_columns
from tessel.functions.parse import is_finite
from tessel.operators.clustering import finite_points
from tessel.sources.snapshots import RoundStore
from tessel.sources.text import number_lines, parse_points, with_file_position

_AVAILABLE_NOW = {"availableNow": True}
#: Input of a micro-batch. Each has a fixed cost, so small files share one.
BATCH_BYTES = 1 << 29

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                  f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
                  f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true"}


def _reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """A file stream with ``max_files`` a micro-batch, or as many as BATCH_BYTES hold."""
    if max_files is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", max_files)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, for states that grow
    with the input; a session that names a state store keeps its own."""
    before = {k: spark.conf.get(k, None) for k in _STATE_ON_DISK}
    if before[f"{_STATE_STORE}.providerClass"] is not None:
        yield
        return
    for k, v in _STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def point_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Points (schema of the existing files) read as a file stream."""
    schema = spark.read.parquet(source).schema
    return _reader(spark, max_files).schema(schema).parquet(source)


def _start(writer, trigger, wait: bool) -> StreamingQuery:
    q = writer.trigger(**(trigger or _AVAILABLE_NOW)).start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _store(spark: SparkSession, out_dir: str, name: str) -> RoundStore:
    return RoundStore(spark, f"{out_dir.rstrip('/')}/{name}")


# ----------------------------------------------------------------- ingestion

def _bad_reason(x: str = "x", y: str = "y"):
    null = F.col(x).isNull() | F.col(y).isNull()
    nan = F.isnan(x) | F.isnan(y)
    return (F.when(null, F.lit("null coordinate"))
            .when(nan, F.lit("NaN coordinate"))
            .when(~(is_finite(F.col(x)) & is_finite(F.col(y))), F.lit("infinite coordinate")))


def ingest_points(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files: int | None = None, trigger=None, wait: bool = True
                  ) -> tuple[StreamingQuery, StreamingQuery]:
    """Quarantine bad rows (with a reason) and keep each point_id's first
    good arrival (earliest loaded_at; ties: lowest x, then y).

    Two queries share the source. Bad rows go through the exactly-once
    Parquet sink to ``out_dir/quarantine``. Good rows feed a running
    ``min`` per point_id held in the state store. In update mode each batch
    emits only the ids whose first arrival changed (in a load-ordered stream,
    only new ids), and these are appended once per batch id to
    ``out_dir/clean``. A batch costs work in proportion to its own rows, not to
    the table. Returns both queries, that of the bad rows first.
    """
    stream = point_stream(spark, source, max_files)
    cols = stream.columns
    tagged = stream.withColumn("reason", _bad_reason())
    bad_q = (tagged.where(F.col("reason").isNotNull()).writeStream.format("parquet")
             .option("path", f"{out_dir.rstrip('/')}/quarantine")
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine"))
    bad_rows = _start(bad_q, trigger, wait)

    others = [c for c in cols if c not in ("point_id", "loaded_at", "x", "y")]
    key = F.struct("loaded_at", "x", "y", *others)
    best = (tagged.where(F.col("reason").isNull())
            .groupBy("point_id").agg(F.min(key).alias("k"))
            .select("point_id", *[F.col(f"k.{c}").alias(c) for c in cols if c != "point_id"]))
    clean = _store(spark, out_dir, "clean")

    def each(batch: DataFrame, batch_id: int) -> None:
        if not clean.has(batch_id):
            clean.save(batch_id, batch.select(*cols))

    w = (best.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", f"{checkpoint.rstrip('/')}/clean"))
    with _state_on_disk(spark):
        return bad_rows, _start(w, trigger, wait)


def clean_points(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """One row per point_id from the table written by ``ingest_points``.

    An id appears twice in the table only if an earlier-loaded row arrived
    after it was first kept; the smaller key wins here.
    """
    rows = _store(spark, out_dir, "clean").read_all(schema)
    cols = [f.name for f in schema.fields]
    others = [c for c in cols if c not in ("point_id", "loaded_at", "x", "y")]
    key = F.struct("loaded_at", "x", "y", *others)
    return (rows.groupBy("point_id").agg(F.min(key).alias("k"))
            .select("point_id", *[F.col(f"k.{c}").alias(c) for c in cols if c != "point_id"]))


def quarantined_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bad rows set aside by ``ingest_points``, with their reason."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine")


_LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                           StructField("x", DoubleType()), StructField("y", DoubleType())])
_BAD_LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType())])


def ingest_point_files(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files: int | None = None, trigger=None, wait: bool = True) -> StreamingQuery:
    """Parse ``x,y`` text files as they arrive; append valid points and
    quarantine invalid lines, each with file name and line number.

    A micro-batch holds whole files, so lines are numbered per batch exactly
    as for a static read.
    """
    stream = with_file_position(
        _reader(spark, max_files).option("lineSep", "\n").text(source))
    valid = _store(spark, out_dir, "points")
    bad = _store(spark, out_dir, "quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        if valid.has(batch_id):
            return
        parsed = parse_points(number_lines(batch)).cache()
        try:
            if not bad.has(batch_id):
                bad.save(batch_id, parsed.where(~F.col("ok")).select("file_name", "line_no"))
            valid.save(batch_id, parsed.where("ok").select("file_name", "line_no", "x", "y"))
        finally:
            parsed.unpersist()

    return _start(stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint),
                  trigger, wait)


def ingested_point_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid points appended by ``ingest_point_files``."""
    return _store(spark, out_dir, "points").read_all(_LINE_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines set aside by ``ingest_point_files``."""
    return _store(spark, out_dir, "quarantine").read_all(_BAD_LINE_SCHEMA)


# ----------------------------------------------------------------- labelling

def assign_points(spark: SparkSession, source: str, c: Centroids, out_dir: str, checkpoint: str,
                  max_files: int | None = None, trigger=None, wait: bool = True) -> StreamingQuery:
    """Append ``point_id, batch_id, loaded_at, pos`` for every arriving good
    point row through the exactly-once Parquet sink."""
    stream = finite_points(point_stream(spark, source, max_files))
    lab = nearest_columns(stream.select("point_id", "batch_id", "loaded_at", "x", "y"),
                          [NearestSpec(c)]).select("point_id", "batch_id", "loaded_at", "pos")
    w = (lab.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger, wait)


_SUMS_SCHEMA = StructType([StructField("pos", IntegerType()), StructField("sum_x", DoubleType()),
                           StructField("sum_y", DoubleType()), StructField("n", LongType())])


def running_cluster_sums(spark: SparkSession, source: str, c: Centroids, out_dir: str,
                         checkpoint: str, max_files: int | None = None, trigger=None,
                         wait: bool = True) -> StreamingQuery:
    """Keep per-cluster ``sum_x, sum_y, n`` current as points arrive.

    The running sums live in the state store; after every batch the complete
    k-row table is written as a new version.
    """
    stream = finite_points(point_stream(spark, source, max_files)).select("x", "y")
    sums = (nearest_columns(stream, [NearestSpec(c)])
            .groupBy("pos").agg(F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
                                F.count(F.lit(1)).alias("n")))
    versions = _store(spark, out_dir, "versions")

    def each(batch: DataFrame, batch_id: int) -> None:
        if not versions.has(batch_id):
            versions.save(batch_id, batch)

    w = (sums.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger, wait)


def current_cluster_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest per-cluster sums with their means."""
    versions = _store(spark, out_dir, "versions")
    last = versions.last_round()
    if last is None:
        base = spark.createDataFrame([], _SUMS_SCHEMA)
    else:
        base = versions.load(last)
    return base.select("pos", "sum_x", "sum_y", "n", (F.col("sum_x") / F.col("n")).alias("cx"),
                       (F.col("sum_y") / F.col("n")).alias("cy"))


def hourly_counts(spark: SparkSession, source: str, c: Centroids, out_dir: str, checkpoint: str,
                  lateness_seconds: int = 3600, max_files: int | None = None, trigger=None,
                  wait: bool = True) -> StreamingQuery:
    """Points per UTC hour of observation and nearest centroid, split into
    on-time and late rows (loaded at or after the window end plus
    ``lateness_seconds``).

    No watermark: a late row updates its window's counts (a correction)
    instead of being dropped. Each batch appends the rows it changed; readers
    take the latest row of a key.
    """
    stream = finite_points(point_stream(spark, source, max_files)).select(
        "x", "y", "observed_at", "loaded_at")
    lab = nearest_columns(stream, [NearestSpec(c)])
    win = F.window("observed_at", "1 hour")
    is_late = (F.col("loaded_at").cast("double")
               >= F.col("window.end").cast("double") + F.lit(float(lateness_seconds)))
    counts = (lab.select("pos", "loaded_at", win.alias("window"))
              .select("pos", F.col("window.start").alias("window_start"), is_late.alias("is_late"))
              .groupBy("window_start", "pos")
              .agg(F.sum((~F.col("is_late")).cast("long")).alias("on_time"),
                   F.sum(F.col("is_late").cast("long")).alias("late")))
    changes = _store(spark, out_dir, "changes")

    def each(batch: DataFrame, batch_id: int) -> None:
        if not changes.has(batch_id):
            changes.save(batch_id, batch.withColumn("batch", F.lit(batch_id).cast("bigint")))

    w = (counts.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger, wait)


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest hourly counts: each key's row from the last batch that changed it."""
    changes = _store(spark, out_dir, "changes").read_all(
        "window_start timestamp, pos int, on_time bigint, late bigint, batch bigint")
    return (changes.groupBy("window_start", "pos")
            .agg(F.max_by(F.struct("on_time", "late"), "batch").alias("n"))
            .select("window_start", "pos", "n.on_time", "n.late"))
