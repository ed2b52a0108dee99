"""Line parsers and line numbering on small, deliberately dirty lines."""

import os

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessel.functions.format import double_text
from tessel.plans import text
from tessel.sources.text import parse_adjacency, parse_matrix, parse_points, read_lines


def lines(spark, items, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(items)],
                                 "file_name string, line_no bigint, line string")


def test_point_lines(spark):
    raw = ["1.5,2", "3,4\r", " 5 , 6 ", "7,8,", "9,10,extra", "", "1;2", "NaN,1", "five,1",
           "１,2", "1e999,2", "-1.25e2,+.5", "4", "1,2\r\r", "\t1,2"]
    got = [(r.x, r.y, r.ok) for r in parse_points(lines(spark, raw)).orderBy("line_no").collect()]
    assert got == [
        (1.5, 2.0, True), (3.0, 4.0, True), (5.0, 6.0, True), (7.0, 8.0, True), (9.0, 10.0, True),
        (None, None, False), (None, None, False), (None, None, False), (None, None, False),
        (None, None, False), (None, None, False), (-125.0, 0.5, True), (None, None, False),
        (None, None, False), (None, None, False)]


def test_adjacency_lines(spark):
    raw = ["1,2,3", "4", "5,6,6,5\r", "7, 8 ,9,, ", "10,,11", "12,abc", "", "13;14",
           "99999999999999999999,1", " 15 "]
    got = [(r.vertex_id, r.neighbors, r.ok) for r in
           parse_adjacency(lines(spark, raw)).orderBy("line_no").collect()]
    assert got == [(1, [2, 3], True), (4, [], True), (5, [6, 6, 5], True), (7, [8, 9], True),
                   (None, None, False), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False), (15, [], True)]


def test_matrix_lines_are_permissive(spark):
    raw = ["0,1,2.5", " 1 , 2 , -3 \r", "1,2", "x,2,3", "1,2,3,4", "", "1\t,2,five"]
    got = [(r.matrix, r.i, r.j, r.v) for r in
           parse_matrix(lines(spark, raw, "matrix/M-0.csv")).orderBy("line_no").collect()]
    assert got == [("M", 0, 1, 2.5), ("M", 1, 2, -3.0), ("M", 1, 2, None), ("M", None, 2, 3.0),
                   ("M", 1, 2, 3.0), ("M", None, None, None), ("M", 1, 2, None)]


def test_line_numbers_survive_many_splits(spark, tmp_path):
    # Made-up files big enough to be cut into several input splits.
    texts = {}
    for f in range(3):
        rows = [f"{f},{i},{'x' * (i % 17)}" for i in range(4000)]
        rows[5] = rows[5] + "\r"
        p = os.path.join(tmp_path, f"part-{f}.txt")
        with open(p, "w", newline="") as fh:
            fh.write("\n".join(rows) + "\n")
        texts[f"part-{f}.txt"] = rows
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, rows in texts.items():
        assert by_file[name] == {i + 1: s for i, s in enumerate(rows)}


def test_read_lines_keeps_carriage_return(spark, tmp_path):
    p = os.path.join(tmp_path, "a.csv")
    with open(p, "w", newline="") as fh:
        fh.write("1,2\r\n3,4\n")
    got = sorted(read_lines(spark, p).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.line) for r in got] == [(1, "1,2\r"), (2, "3,4")]
    assert parse_points(read_lines(spark, p)).where("ok").count() == 2
    assert isinstance(got[0], Row)


def digits(number):
    return len(number.lower().split("e")[0].replace(".", "").strip("-0"))


def test_doubles_are_written_with_the_fewest_digits(spark):
    rng = np.random.default_rng(3)
    values = [1e23, 2.0 ** -44, -2.82879384806159e17, 5.0, 0.001, 1e7, 9999999.999999998, 0.1 + 0.2, -0.0,
              2e-3, 123456.78901234567]
    values += (rng.standard_normal(3000) * 10.0 ** rng.integers(-12, 25, 3000)).tolist()
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for v, line in table.select("v", double_text(F.col("v"))).collect():
        assert float(line) == v and digits(line) == digits(repr(v)), (v, line)
        assert ("E" in line) == (v != 0 and not 1e-3 <= abs(v) < 1e7) and "." in line
    odd = spark.createDataFrame([(float("nan"),), (float("-inf"),), (None,)], "v double")
    assert [r[0] for r in odd.select(double_text(F.col("v"))).collect()] == ["NaN", "-Infinity", None]


def test_unusable_centroid_files_are_reported(spark, tmp_path):
    # Made-up lines, one of them broken on purpose.
    rows = [("centroids/a.csv", 1, "1,2"), ("centroids/b.csv", 1, "x,2"), ("matrix/M-a/b.csv", 1, "1,2,3")]
    (spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
     .write.parquet(str(tmp_path / "raw_lines.parquet")))
    assert text.read_centroids(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    report = spark.read.parquet(str(tmp_path / "out" / "unusable"))
    assert [r.file_name for r in report.collect()] == ["centroids/b.csv"]
    assert [r.matrix for r in text.read_matrix(spark, str(tmp_path)).collect()] == ["M"]
