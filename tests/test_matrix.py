"""Sparse products: the small worked example, NumPy and null handling."""

import numpy as np

from tessel.operators import matrix as MX

M_SMALL = [(0, 0, 5.0), (0, 1, -3.0), (0, 2, -1.0), (1, 0, 3.0), (1, 1, -2.0), (1, 2, 4.0),
           (2, 0, 1.0), (2, 2, 6.0), (3, 0, -4.0), (3, 1, 2.0), (3, 2, 7.0)]
N_SMALL = [(0, 0, 5.0), (0, 1, -3.0), (0, 2, -1.0), (1, 0, 3.0), (1, 1, 8.0), (1, 2, -2.0),
           (2, 0, 9.0), (2, 1, 4.0)]
PRODUCT = {(0, 0): 7.0, (0, 1): -43.0, (0, 2): 1.0, (1, 0): 45.0, (1, 1): -9.0, (1, 2): 1.0,
           (2, 0): 59.0, (2, 1): 21.0, (2, 2): -1.0, (3, 0): 49.0, (3, 1): 56.0, (3, 2): 0.0}

SCHEMA = "i bigint, j bigint, v double"


def test_worked_example_keeps_zero_cell(spark):
    m = spark.createDataFrame(M_SMALL, SCHEMA)
    n = spark.createDataFrame(N_SMALL, SCHEMA)
    got = {(r.i, r.j): r.v for r in MX.multiply(m, n).collect()}
    assert got == PRODUCT


def test_random_product_matches_numpy(spark):
    rng = np.random.default_rng(0)
    a = (rng.random((30, 20)) < 0.2) * np.round(rng.uniform(-10, 10, (30, 20)) * 4) / 4
    b = (rng.random((20, 25)) < 0.2) * np.round(rng.uniform(-10, 10, (20, 25)) * 4) / 4
    to_rows = lambda x: [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    got = MX.multiply(spark.createDataFrame(to_rows(a), SCHEMA),
                      spark.createDataFrame(to_rows(b), SCHEMA)).collect()
    want = a @ b
    # Cells with at least one joined pair, whatever their sum.
    touched = ((a != 0).astype(int) @ (b != 0).astype(int)) > 0
    assert {(r.i, r.j) for r in got} == set(zip(*np.nonzero(touched)))
    for r in got:
        assert r.v == want[r.i, r.j]


def test_nulls_and_repeats(spark):
    m = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0), (1, None, 5.0), (None, 1, 3.0),
                               (2, 1, None)], SCHEMA)
    n = spark.createDataFrame([(0, 4, 10.0), (1, 4, 1.0), (None, 4, 7.0)], SCHEMA)
    got = {(r.i, r.j): r.v for r in MX.multiply(m, n).collect()}
    assert got == {(0, 4): 30.0, (None, 4): 3.0, (2, 4): None}
    size = MX.multiply_output_size(m, n).first()
    assert (size.pairs, size.cells) == (4, 3)


def test_empty_input(spark):
    m = spark.createDataFrame([], SCHEMA)
    n = spark.createDataFrame(N_SMALL, SCHEMA)
    assert MX.multiply(m, n).count() == 0
    assert MX.multiply_output_size(m, n).first().pairs == 0


def test_estimated_cells_within_five_percent(spark):
    rng = np.random.default_rng(8)
    m = [(int(i), int(k), 1.0) for i, k in zip(rng.integers(0, 3000, 20000), rng.integers(0, 200, 20000))]
    n = [(int(k), int(j), 1.0) for k, j in zip(rng.integers(0, 200, 3000), rng.integers(0, 400, 3000))]
    mdf, ndf = spark.createDataFrame(m, SCHEMA), spark.createDataFrame(n, SCHEMA)
    exact = MX.multiply_output_size(mdf, ndf).first()
    est = MX.approx_product_cells(mdf, ndf).first()
    assert est.pairs == exact.pairs
    assert abs(est.cells_est - exact.cells) <= 0.05 * exact.cells


def test_plan_has_no_cartesian_product(spark):
    m = spark.createDataFrame(M_SMALL, SCHEMA)
    n = spark.createDataFrame(N_SMALL, SCHEMA)
    plan = MX.multiply(m, n)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_product_ignores_partitioning(spark):
    rng = np.random.default_rng(41)
    m = [(int(i), int(k), float(v)) for i, k, v in
         zip(rng.integers(0, 50, 600), rng.integers(0, 30, 600), np.round(rng.uniform(-10, 10, 600) * 4) / 4)]
    n = [(int(k), int(j), float(v)) for k, j, v in
         zip(rng.integers(0, 30, 400), rng.integers(0, 40, 400), np.round(rng.uniform(-10, 10, 400) * 4) / 4)]
    base = sorted(MX.multiply(spark.createDataFrame(m, SCHEMA), spark.createDataFrame(n, SCHEMA)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            got = MX.multiply(spark.createDataFrame(m, SCHEMA).repartition(parts + 2),
                              spark.createDataFrame(n, SCHEMA).repartition(parts))
            assert sorted(got.collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
