"""One k-means step over point and centroid text files.

``run`` labels each valid point with its nearest centroid and writes the new
centroids as ``x,y`` lines. ``combining=True`` first forms per-file partial
sums and then merges them, which gives the same centroids however the
points are split into files and tasks.

    spark-submit -m tessel.jobs.kmeans_step POINTS CENTROIDS OUT [--combining]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tessel.jobs.common import load_centroid_file, load_points
from tessel.operators import clustering as K
from tessel.sources.sinks import centroid_lines, write_lines


def run(spark: SparkSession, points_path, centroids_path: str, out_dir: str,
        quarantine_path: str | None = None, combining: bool = False) -> DataFrame:
    """Write the stepped centroids to ``out_dir``; return ``pos, cx, cy, n``.

    The centroid file is read and checked before any point is parsed.
    Invalid point lines go to ``quarantine_path`` (default: ``out_dir``
    with ``.quarantine`` appended).
    """
    c = load_centroid_file(spark, centroids_path)
    q = quarantine_path or out_dir.rstrip("/") + ".quarantine"
    pts = load_points(spark, points_path, q)
    lab = K.assign_nearest(pts, c)
    if combining:
        result = K.merge_cluster_sums(K.cluster_sums(lab, by=("file_name",)))
    else:
        result = K.cluster_means(lab)
    result = result.select("pos", "cx", "cy", "n").cache()
    write_lines(centroid_lines(result, "plain"), out_dir)
    return result


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("points")
    ap.add_argument("centroids")
    ap.add_argument("out")
    ap.add_argument("--quarantine")
    ap.add_argument("--combining", action="store_true")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("kmeans-step").getOrCreate()
    run(spark, a.points, a.centroids, a.out, a.quarantine, a.combining)


if __name__ == "__main__":
    main()
