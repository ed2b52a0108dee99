"""Several k-means rounds over point and centroid text files, printed.

Valid points are parsed once and kept (persisted) across rounds; each round
ships the current centroids to the tasks and collects only the k new ones.
The final centroids are printed one per line as ``(x,y)``.

    spark-submit -m tessel.jobs.kmeans_rounds POINTS CENTROIDS [--rounds 5]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tessel.functions.format import double_text
from tessel.jobs.common import load_centroid_file, load_points
from tessel.operators import clustering as K
from tessel.sources.sinks import centroid_lines


def run(spark: SparkSession, points_path, centroids_path: str, rounds: int = 5,
        quarantine_path: str | None = None, out=print) -> DataFrame:
    """Run the rounds, print ``(x,y)`` lines through ``out`` and return
    ``pos, cx, cy, n``."""
    c = load_centroid_file(spark, centroids_path)
    pts = load_points(spark, points_path, quarantine_path)
    res = K.kmeans(pts, c, rounds)
    result = K.result_frame(spark, res)
    for r in centroid_lines(result, "tuple").orderBy("pos").select("line").collect():
        out(r["line"])
    return result


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("points")
    ap.add_argument("centroids")
    ap.add_argument("--rounds", type=int, default=5)
    ap.add_argument("--quarantine")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("kmeans-rounds").getOrCreate()
    run(spark, a.points, a.centroids, a.rounds, a.quarantine)


if __name__ == "__main__":
    main()
