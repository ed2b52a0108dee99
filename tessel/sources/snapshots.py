"""Round-by-round snapshots that let iterative jobs resume after a stop.

A store is a folder (on the shared file system) holding one Parquet folder
per written round plus a small mark for each round whose write finished,
saying where it is and which run wrote it. A round folder without a mark is an
interrupted write: it is ignored, and the round is written again to a new
folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tessel.functions.nearest import Centroids

_MARK = "path string, run string, round int"


class RoundStore:
    """Snapshots of an iterative job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = ""

    def bind(self, run: str) -> None:
        """Tie the store to what ``run`` describes, say its starting values.

        Raises ``ValueError`` if it already holds rounds of another run.
        """
        self.run = run
        done = self._done()
        other = None if done is None else done.where(F.col("run") != run).first()
        if other is not None:
            raise ValueError(f"{self.root} holds rounds of another run: {other['run']}")

    def _new_round_path(self, r: int) -> str:
        return f"{self.root}/round-{r:05d}-{uuid.uuid4().hex[:12]}"

    def _done(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MARK).parquet(f"{self.root}/_done")
        except AnalysisException:
            return None

    def last_round(self, upto: int | None = None) -> int | None:
        """Highest round (not above ``upto``) whose snapshot completed, or None."""
        done = self._done()
        if done is None:
            return None
        if upto is not None:
            done = done.where(F.col("round") <= upto)
        return done.agg(F.max("round")).first()[0]

    def _mark_path(self, r: int) -> str:
        return f"{self.root}/_done/round={r}"

    def _mark_done(self, r: int, path: str) -> None:
        (self.spark.createDataFrame([(path, self.run)], "path string, run string")
         .coalesce(1).write.mode("append").parquet(self._mark_path(r)))

    def has(self, r: int) -> bool:
        """Whether round ``r`` completed; looks at that round's mark alone."""
        return self._path(r) is not None

    def _path(self, r: int) -> str | None:
        try:
            marks = self.spark.read.schema("path string").parquet(self._mark_path(r))
        except AnalysisException:
            return None
        return marks.agg(F.min("path")).first()[0]

    def save(self, r: int, df: DataFrame) -> DataFrame:
        """Write round ``r`` and return it read back from storage, which also
        cuts the lineage for the next round."""
        path = self._new_round_path(r)
        df.write.mode("errorifexists").parquet(path)
        self._mark_done(r, path)
        return self.spark.read.parquet(path)

    def completed(self) -> dict[int, str]:
        """Completed rounds and the folder holding each."""
        done = self._done()
        if done is None:
            return {}
        out: dict[int, str] = {}
        for row in done.collect():
            r, path = int(row["round"]), row["path"]
            out[r] = min(out.get(r, path), path)
        return out

    def read_all(self, schema) -> DataFrame:
        """Every completed round unioned (empty with ``schema`` if none)."""
        paths = list(self.completed().values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def load(self, r: int) -> DataFrame:
        """The completed snapshot of round ``r``."""
        path = self._path(r)
        if path is None:
            raise FileNotFoundError(f"round {r} has no completed snapshot in {self.root}")
        return self.spark.read.parquet(path)

    def save_centroids(self, r: int, res) -> None:
        rows = [(p, a, b, res.counts[p]) for p, a, b in res.centroids.rows()]
        df = self.spark.createDataFrame(rows, "pos int, cx double, cy double, n bigint")
        self.save(r, df.coalesce(1))

    def load_centroids(self, r: int, name: str = ""):
        from tessel.operators.clustering import RoundResult

        rows = self.load(r).collect()
        c = Centroids.from_rows([(x["pos"], x["cx"], x["cy"]) for x in rows], name)
        return RoundResult(c, {int(x["pos"]): int(x["n"]) for x in rows})
