"""Text-file jobs end to end on small made-up files."""

import os

import pytest

from tessel.jobs import graph_partition, kmeans_rounds, kmeans_step, multiply
from tessel.operators.clustering import BadCentroids


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def read_out(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += fh.read().splitlines()
    return out


POINTS = ["0,0", "1,1\r", "9,9", "10,10", "bad", "10,11,extra", "", "50,50"]


def test_step_writes_centroids_and_quarantine(spark, tmp_path):
    write(str(tmp_path / "pts" / "p0.csv"), POINTS)
    write(str(tmp_path / "c.csv"), ["0,0", "10,10", "100,100"])
    out = str(tmp_path / "out")
    res = kmeans_step.run(spark, str(tmp_path / "pts"), str(tmp_path / "c.csv"), out)
    assert sorted(tuple(r) for r in res.collect()) == [(0, 0.5, 0.5, 2), (1, 19.75, 20.0, 4)]
    assert sorted(read_out(out)) == sorted(["0.5,0.5", "19.75,20.0"])
    bad = spark.read.parquet(out + ".quarantine").collect()
    assert sorted(r.line_no for r in bad) == [5, 7]


def test_combining_step_does_not_depend_on_file_split(spark, tmp_path):
    write(str(tmp_path / "c.csv"), ["0,0", "10,10", "100,100"])
    write(str(tmp_path / "one" / "p.csv"), POINTS)
    for i, line in enumerate(POINTS):
        write(str(tmp_path / "many" / f"p{i}.csv"), [line])
    a = kmeans_step.run(spark, str(tmp_path / "one"), str(tmp_path / "c.csv"), str(tmp_path / "o1"),
                        combining=True)
    b = kmeans_step.run(spark, str(tmp_path / "many"), str(tmp_path / "c.csv"), str(tmp_path / "o2"),
                        combining=True)
    plain = kmeans_step.run(spark, str(tmp_path / "one"), str(tmp_path / "c.csv"), str(tmp_path / "o3"))
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("centroids", [None, ["0,0", "abc,1"], []])
def test_bad_or_missing_centroid_file_fails(spark, tmp_path, centroids):
    write(str(tmp_path / "pts" / "p0.csv"), POINTS)
    c = str(tmp_path / "c.csv")
    if centroids is not None:
        write(c, centroids)
    with pytest.raises(BadCentroids):
        kmeans_step.run(spark, str(tmp_path / "pts"), c, str(tmp_path / "out"))


def test_rounds_job_prints_tuples(spark, tmp_path):
    write(str(tmp_path / "pts" / "p0.csv"), POINTS)
    write(str(tmp_path / "c.csv"), ["0,0", "10,10", "100,100"])
    printed = []
    kmeans_rounds.run(spark, str(tmp_path / "pts"), str(tmp_path / "c.csv"), 5, out=printed.append)
    # Round 1 gives (0.5,0.5) and (19.75,20.0); (9,9), (10,10) and then (10,11)
    # move to the first centroid, which settles by round 3.
    assert printed == ["(6.0,6.2)", "(50.0,50.0)"]


GRAPH = ["1,2,3", "2,4", "3,4,", "4", "9,9", "bad,line", "5,6"]


def test_bfs_job_writes_sizes_and_resumes(spark, tmp_path):
    write(str(tmp_path / "g" / "a.txt"), GRAPH)
    work, out = str(tmp_path / "work"), str(tmp_path / "out")
    sizes = {r.seed: r.n for r in graph_partition.bfs(spark, str(tmp_path / "g"), work, out).collect()}
    # Six declared vertices, so all are seeds; 6 is reached from 5.
    assert sizes == {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 5: 2}
    assert sorted(read_out(out)) == sorted(f"{k}\t{v}" for k, v in sizes.items())
    again = graph_partition.bfs(spark, str(tmp_path / "g"), work, str(tmp_path / "out2"))
    assert {r.seed: r.n for r in again.collect()} == sizes


def test_label_job_prints_tuples(spark, tmp_path):
    write(str(tmp_path / "g" / "a.txt"), GRAPH)
    printed = []
    graph_partition.labels(spark, str(tmp_path / "g"), 6, out=printed.append)
    assert printed == ["(1,1)", "(2,1)", "(3,1)", "(4,1)", "(5,2)", "(9,1)"]


def test_multiply_job_worked_example(spark, tmp_path):
    from tests.test_matrix import M_SMALL, N_SMALL, PRODUCT

    write(str(tmp_path / "M.csv"), [f"{i},{j},{int(v)}" for i, j, v in M_SMALL])
    write(str(tmp_path / "N.csv"), [f" {i}, {j} ,{v}\r" for i, j, v in N_SMALL])
    out = str(tmp_path / "out")
    multiply.run(spark, str(tmp_path / "M.csv"), str(tmp_path / "N.csv"), out)
    assert sorted(read_out(out)) == sorted(f"{i},{j},{v}" for (i, j), v in PRODUCT.items())
