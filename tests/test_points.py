"""Point de-duplication and load reports on made-up rows."""

import datetime as dt

from tessel.operators import points as P

SCHEMA = "point_id bigint, batch_id bigint, x double, y double, observed_at timestamp, loaded_at timestamp"


def t(minutes):
    return dt.datetime(2026, 3, 1, 0, 0) + dt.timedelta(minutes=minutes)


def test_first_arrival_and_tie_rules(spark):
    nan = float("nan")
    rows = [
        (1, 7, 1.0, 1.0, t(0), t(5)),
        (1, 7, 1.0, 1.0, t(0), t(5)),      # exact re-send
        (1, 7, 1.0, 1.0, t(0), t(90)),     # redelivery
        (2, 9, None, 3.0, t(0), t(1)),     # same load time: null x sorts last
        (2, 9, 4.0, 3.0, t(0), t(1)),
        (3, 9, nan, 1.0, t(0), t(1)),      # NaN sorts above every number
        (3, 9, 8.0, 1.0, t(0), t(1)),
        (4, 3, 1.0, 1.0, t(2), t(1)),
        (4, 2, 1.0, 1.0, t(2), t(1)),      # equal times: lower batch wins
    ]
    got = {r.point_id: (r.batch_id, r.x, r.loaded_at, r.copies)
           for r in P.dedupe_points(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (7, 1.0, t(5), 3), 2: (9, 4.0, t(1), 2), 3: (9, 8.0, t(1), 2), 4: (2, 1.0, t(1), 2)}


def test_quality_report(spark):
    inf = float("inf")
    rows = [(1, 1, 1.0, 1.0, t(0), t(30)), (1, 1, 1.0, 1.0, t(0), t(61)), (2, 1, None, 1.0, t(0), t(0)),
            (3, 1, inf, 1.0, t(0), t(60)), (4, 2, float("nan"), None, t(0), t(0))]
    got = {r.batch_id: tuple(r)[1:] for r in P.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    # rows, ids, repeats, null_coord, nonfinite, late
    assert got == {1: (4, 3, 1, 1, 1, 1), 2: (1, 1, 0, 1, 0, 0)}


def test_estimated_distinct_ids_within_five_percent(spark):
    rows = [(i % 5000, i % 3, 0.0, 0.0, t(0), t(0)) for i in range(30000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r.batch_id: r.ids for r in P.quality_report(df).collect()}
    for r in P.approx_batch_ids(df).collect():
        assert abs(r.ids_est - exact[r.batch_id]) <= 0.05 * exact[r.batch_id]
