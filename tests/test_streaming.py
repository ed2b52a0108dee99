"""Streaming jobs: results equal the batch computation, and a restarted job
neither loses nor repeats rows."""

import datetime as dt
import os

import numpy as np

from tessel.functions.nearest import Centroids
from tessel.operators import clustering as K
from tessel.sources.snapshots import RoundStore
from tessel.streaming import points as S

SCHEMA = "point_id bigint, batch_id bigint, x double, y double, observed_at timestamp, loaded_at timestamp"
C = Centroids.from_rows([(0, 10.0, 10.0), (1, 60.0, 60.0), (2, 90.0, 10.0)])


def made_up_points(seed, n, start_id=0, late_every=7, day=0):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 3, 1) + dt.timedelta(days=day)
    rows = []
    for i in range(n):
        obs = base + dt.timedelta(minutes=int(rng.integers(0, 600)))
        lag = dt.timedelta(hours=3) if i % late_every == 0 else dt.timedelta(minutes=2)
        x = float(np.round(rng.uniform(0, 100) * 1024) / 1024)
        y = float(np.round(rng.uniform(0, 100) * 1024) / 1024)
        if i % 11 == 0:
            x = float("nan")
        if i % 13 == 0:
            y = None
        rows.append((start_id + i % (n // 2 + 1), int(i % 3), x, y, obs, obs + lag))
    return rows


def write_arrival(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_results_equal_batch_and_survive_restart(spark, tmp_path):
    src = str(tmp_path / "in")
    out = str(tmp_path / "out")
    # The second file arrives later, as a stream in load order does; its ids
    # overlap the first file's, so those rows are redeliveries.
    rows1, rows2 = made_up_points(1, 400), made_up_points(2, 300, start_id=150, day=1)
    write_arrival(spark, src, "a", rows1)
    ck = {k: str(tmp_path / f"ck-{k}") for k in ("lab", "sums", "hourly", "clean")}
    glob = src + "/*"

    def run_all():
        S.assign_points(spark, glob, C, out + "/lab", ck["lab"])
        S.running_cluster_sums(spark, glob, C, out + "/sums", ck["sums"])
        S.hourly_counts(spark, glob, C, out + "/hourly", ck["hourly"])
        S.ingest_points(spark, glob, out + "/clean", ck["clean"])

    run_all()
    write_arrival(spark, src, "b", rows2)
    run_all()  # the restart only sees the new file
    run_all()  # nothing new: nothing changes

    all_rows = spark.createDataFrame(rows1 + rows2, SCHEMA)
    good = K.finite_points(all_rows)
    lab = K.assign_nearest(good, C)
    want_lab = sorted((r.point_id, r.batch_id, r.loaded_at, r.pos) for r in lab.collect())
    got_lab = sorted(tuple(r) for r in spark.read.parquet(out + "/lab").collect())
    assert got_lab == want_lab

    want_sums = {r.pos: (r.sum_x, r.sum_y, r.n) for r in K.cluster_sums(lab).collect()}
    got_sums = {r.pos: (r.sum_x, r.sum_y, r.n) for r in S.current_cluster_sums(spark, out + "/sums").collect()}
    assert got_sums == want_sums

    want_h = {}
    for r in good.collect():
        pos = int(np.argmin((C.cx - r.x) ** 2 + (C.cy - r.y) ** 2))
        start = r.observed_at.replace(minute=0, second=0, microsecond=0)
        late = r.loaded_at >= start + dt.timedelta(hours=2)
        on, lt = want_h.get((start, pos), (0, 0))
        want_h[(start, pos)] = (on + (not late), lt + late)
    got_h = {(r.window_start, r.pos): (r.on_time, r.late)
             for r in S.current_hourly_counts(spark, out + "/hourly").collect()}
    assert got_h == want_h
    assert sum(v[1] for v in got_h.values()) > 0

    clean = {r.point_id: (r.loaded_at, r.x, r.y) for r in
             S.clean_points(spark, out + "/clean", all_rows.schema).collect()}
    want_clean = {}
    for r in good.collect():
        cur = want_clean.get(r.point_id)
        if cur is None or (r.loaded_at, r.x, r.y) < cur:
            want_clean[r.point_id] = (r.loaded_at, r.x, r.y)
    assert clean == want_clean
    bad = S.quarantined_points(spark, out + "/clean")
    assert bad.count() == all_rows.count() - good.count()
    assert {r.reason for r in bad.collect()} == {"null coordinate", "NaN coordinate"}


def test_point_file_stream(spark, tmp_path):
    src = tmp_path / "files"
    src.mkdir()
    # Made-up point files with a few broken lines.
    (src / "a.csv").write_text("1,2\n3,4\r\nbad\n\n5,6,7\n", newline="")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.ingest_point_files(spark, str(src), out, ck)
    (src / "b.csv").write_text("7;8\n9,10\n", newline="")
    S.ingest_point_files(spark, str(src), out, ck)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.x, r.y)
                 for r in S.ingested_point_lines(spark, out).collect())
    assert got == [("a.csv", 1, 1.0, 2.0), ("a.csv", 2, 3.0, 4.0), ("a.csv", 5, 5.0, 6.0),
                   ("b.csv", 2, 9.0, 10.0)]
    bad = sorted((os.path.basename(r.file_name), r.line_no) for r in S.quarantined_lines(spark, out).collect())
    assert bad == [("a.csv", 3), ("a.csv", 4), ("b.csv", 1)]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    src, text = str(tmp_path / "in"), tmp_path / "files"
    text.mkdir()
    for k in range(3):
        write_arrival(spark, src, f"p{k}", made_up_points(k, 20))
        (text / f"{k}.csv").write_text("1,2\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.ingest_points(spark, src + "/*", out + "/a", ck + "/a")
    S.running_cluster_sums(spark, src + "/*", C, out + "/b", ck + "/b")
    S.hourly_counts(spark, src + "/*", C, out + "/c", ck + "/c")
    S.ingest_point_files(spark, str(text), out + "/d", ck + "/d")
    for store in ("a/clean", "b/versions", "c/changes", "d/points"):
        assert list(RoundStore(spark, f"{out}/{store}").completed()) == [0]
    assert S.ingested_point_lines(spark, out + "/d").count() == 3


def test_growing_state_is_kept_on_disk_and_the_session_left_alone(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    write_arrival(spark, str(tmp_path / "in"), "a", made_up_points(1, 20))
    before = spark.conf.get(key)
    _, good = S.ingest_points(spark, str(tmp_path / "in/*"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert "rocksdbPutCount" in good.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get(key) == before
