"""Minimum spanning forests against taking links one by one in order."""

import random

import pytest

from tessel.operators.forest import minimum_spanning_forest

SCHEMA = "matrix string, i bigint, j bigint, v double"


def plain_forest(rows):
    cells = {}
    for m, i, j, v in rows:
        if None not in (i, j, v) and abs(v) < float("inf") and i != j:
            cells[m, i, j] = cells.get((m, i, j), 0) + v
    group, out = {}, []

    def root(x):
        while group.setdefault(x, x) != x:
            group[x] = x = group[group[x]]
        return x

    for v, i, j, m in sorted((v, i, j, m) for (m, i, j), v in cells.items() if v):
        a, b = root((m, i)), root((m, j))
        if a != b:
            group[a] = b
            out.append((m, i, j, v))
    return sorted(out)


def sample(seed, vertices, links):
    """Two matrices with ties, a hub, repeats, zeros, nulls and non-finite values."""
    rng = random.Random(seed)
    rows = [(rng.choice("MN"), rng.randrange(vertices), rng.randrange(vertices), rng.randint(-8, 8) / 4) for _ in range(links)]
    rows += [("M", 0, k, 1.0) for k in range(vertices)] + [("M", 900 + k, 901 + k, 0.25 * k) for k in range(20)] + rows[:5]
    return rows + [("N", None, 1, 1.0), ("N", 1, None, 1.0), ("N", 1, 2, None), ("N", 1, 950, float("nan")), ("N", 1, 951, float("inf"))]


@pytest.mark.parametrize("rows", [sample(1, 60, 150), [("M", 1, 1, 2.0), ("M", 1, 2, 3.0), ("M", 2, 1, 3.0)], []])
def test_the_forest_is_that_of_taking_links_in_order(spark, rows):
    found = minimum_spanning_forest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["matrix", "i", "j", "weight"]
    assert sorted(map(tuple, found.collect())) == plain_forest(rows)
